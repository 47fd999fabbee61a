WITH RECURSIVE {{ shared/ledger }},
{{ shared/line_accounts }},
offered AS (
    SELECT *, unnest((SELECT list(line_code) FROM report_layout)) AS line_code
    FROM (
        SELECT region, month_end, number, is_actual, is_budget, sum(booked) AS monthly, sum(in_revenue) AS revenue
        FROM reported LEFT JOIN dim_entity USING (entity)
        GROUP BY ALL
    )
),
totals AS (
    SELECT region, month_end, line_code, {{ shared/actual_and_budget }},
        actual::DOUBLE / nullif(sum(revenue) FILTER (is_actual), 0) AS margin_actual,
        budget::DOUBLE / nullif(sum(revenue) FILTER (is_budget), 0) AS margin_budget
    FROM (
        SELECT offered.*, if(line_accounts.number IS NULL, 0, monthly) AS booked
        FROM offered LEFT JOIN line_accounts USING (line_code, number)
    )
    GROUP BY region, month_end, line_code
),
expected AS (
    SELECT *, unnest((SELECT list(month_end) FROM calendar SEMI JOIN reported USING (year))) AS month_end
    FROM (SELECT DISTINCT region, line_code FROM totals) JOIN report_layout USING (line_code)
),
paired AS (
    SELECT e.region, e.month_end, e.line_code, line_order, label, line_type, t.actual, t.budget, p.actual AS prior_year,
        t.margin_actual, t.margin_budget, p.margin_actual AS margin_py
    FROM expected e
    LEFT JOIN totals t ON t.region IS NOT DISTINCT FROM e.region AND t.line_code = e.line_code
        AND t.month_end = e.month_end
    LEFT JOIN totals p ON p.region IS NOT DISTINCT FROM e.region AND p.line_code = e.line_code
        AND p.month_end = last_day(e.month_end - INTERVAL 1 YEAR)
)
SELECT * EXCLUDE (margin_actual, margin_budget, margin_py), {{ shared/variance }},
    margin_actual, margin_budget, margin_py,
    100 * (margin_actual - margin_budget) AS variance_pp, 100 * (margin_actual - margin_py) AS yoy_pp
FROM paired

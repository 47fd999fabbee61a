WITH {{ shared/ledger }},
totals AS (
    SELECT region, month_end, kpi, sum(in_kpi) FILTER (is_actual) AS actual, sum(in_kpi) FILTER (is_budget) AS budget
    FROM reported_by_kpi LEFT JOIN dim_entity USING (entity)
    GROUP BY ALL
),
expected AS (
    SELECT *, unnest((SELECT list(month_end) FROM calendar SEMI JOIN reported USING (year))) AS month_end
    FROM (SELECT DISTINCT region, kpi FROM totals)
),
paired AS (
    SELECT e.region, e.month_end, e.kpi, t.actual, t.budget, p.actual AS prior_year
    FROM expected e
    LEFT JOIN totals t ON t.region IS NOT DISTINCT FROM e.region AND t.kpi = e.kpi AND t.month_end = e.month_end
    LEFT JOIN totals p ON p.region IS NOT DISTINCT FROM e.region AND p.kpi = e.kpi
        AND p.month_end = last_day(e.month_end - INTERVAL 1 YEAR)
)
SELECT *, {{ shared/variance }}, actual - prior_year AS yoy, yoy::DOUBLE / nullif(prior_year, 0) AS yoy_pct FROM paired

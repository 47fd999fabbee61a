WITH {{ shared/ledger }},
margins AS (
    SELECT entity, product, year,
        (sum(in_gross_profit) FILTER (is_actual))::DOUBLE
            / nullif(sum(in_revenue) FILTER (is_actual), 0) AS margin_actual,
        (sum(in_gross_profit) FILTER (is_budget))::DOUBLE
            / nullif(sum(in_revenue) FILTER (is_budget), 0) AS margin_budget
    FROM reported
    WHERE number BETWEEN 4000 AND 5999
    GROUP BY entity, product, year
)
SELECT t.*, p.margin_actual AS margin_py, 100 * (t.margin_actual - t.margin_budget) AS variance_pp,
    100 * (t.margin_actual - p.margin_actual) AS yoy_pp
FROM margins t
LEFT JOIN margins p
    ON t.entity IS NOT DISTINCT FROM p.entity AND t.product IS NOT DISTINCT FROM p.product AND t.year = p.year + 1

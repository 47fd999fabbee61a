WITH {{ shared/ledger }},
totals AS (
    SELECT entity, year, quarter, sum(in_revenue) AS revenue, sum(in_ebitda) AS ebitda
    FROM reported
    WHERE is_actual
    GROUP BY ALL
)
SELECT t.entity, t.year, t.quarter,
    t.revenue, p.revenue AS revenue_py, t.revenue - p.revenue AS revenue_yoy,
    revenue_yoy::DOUBLE / nullif(p.revenue, 0) AS revenue_yoy_pct,
    t.ebitda, p.ebitda AS ebitda_py, t.ebitda - p.ebitda AS ebitda_yoy,
    ebitda_yoy::DOUBLE / nullif(p.ebitda, 0) AS ebitda_yoy_pct
FROM totals t
LEFT JOIN totals p ON t.entity IS NOT DISTINCT FROM p.entity AND t.quarter = p.quarter AND t.year = p.year + 1

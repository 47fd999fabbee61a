WITH {{ shared/ledger }},
selected AS (
    SELECT * REPLACE (
        if(selection LIKE '%year%', year, NULL) AS year, if(selection LIKE '%region%', region, NULL) AS region
    )
    FROM (
        SELECT *, unnest(['all', 'year', 'region', 'year_region']) AS selection
        FROM reported LEFT JOIN dim_entity USING (entity)
    )
)
SELECT selection, year, region,
    sum(in_revenue) FILTER (is_actual) AS revenue, abs(sum(in_cogs) FILTER (is_actual)) AS cogs_abs,
    sum(in_gross_profit) FILTER (is_actual) AS gross_profit, gross_profit::DOUBLE / nullif(revenue, 0) AS gross_margin,
    abs(sum(in_opex) FILTER (is_actual)) AS opex_abs, sum(in_ebitda) FILTER (is_actual) AS ebitda,
    revenue - sum(in_revenue) FILTER (is_budget) AS revenue_variance,
    revenue_variance::DOUBLE / nullif(sum(in_revenue) FILTER (is_budget), 0) AS revenue_variance_pct,
    ebitda - sum(in_ebitda) FILTER (is_budget) AS ebitda_variance,
    ebitda_variance::DOUBLE / nullif(sum(in_ebitda) FILTER (is_budget), 0) AS ebitda_variance_pct
FROM selected
GROUP BY selection, year, region

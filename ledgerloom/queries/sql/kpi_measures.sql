WITH {{ shared/ledger }}
SELECT entity, year, quarter,
    sum(in_revenue) FILTER (is_actual) AS revenue_actual, sum(in_revenue) FILTER (is_budget) AS revenue_budget,
    sum(in_cogs) FILTER (is_actual) AS cogs_actual, sum(in_cogs) FILTER (is_budget) AS cogs_budget,
    revenue_actual + cogs_actual AS gross_profit_actual, revenue_budget + cogs_budget AS gross_profit_budget,
    sum(in_opex) FILTER (is_actual) AS opex_actual, sum(in_opex) FILTER (is_budget) AS opex_budget,
    gross_profit_actual + opex_actual AS ebitda_actual, gross_profit_budget + opex_budget AS ebitda_budget,
    revenue_actual - revenue_budget AS revenue_variance,
    revenue_variance::DOUBLE / nullif(revenue_budget, 0) AS revenue_variance_pct,
    ebitda_actual - ebitda_budget AS ebitda_variance,
    ebitda_variance::DOUBLE / nullif(ebitda_budget, 0) AS ebitda_variance_pct
FROM reported
GROUP BY entity, year, quarter

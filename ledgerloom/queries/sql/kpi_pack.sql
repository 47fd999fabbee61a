SELECT month_end_date,
    revenue_actual, revenue_budget, revenue_actual - revenue_budget AS revenue_variance,
    revenue_variance::DOUBLE / nullif(revenue_budget, 0) AS revenue_variance_pct,
    cogs_actual, cogs_budget, cogs_actual - cogs_budget AS cogs_variance,
    cogs_variance::DOUBLE / nullif(cogs_budget, 0) AS cogs_variance_pct,
    opex_actual, opex_budget, opex_actual - opex_budget AS opex_variance,
    opex_variance::DOUBLE / nullif(opex_budget, 0) AS opex_variance_pct,
    ebitda_actual, ebitda_budget, ebitda_actual - ebitda_budget AS ebitda_variance,
    ebitda_variance::DOUBLE / nullif(ebitda_budget, 0) AS ebitda_variance_pct
FROM ({{ scenario_pivot }})
ORDER BY month_end_date NULLS FIRST

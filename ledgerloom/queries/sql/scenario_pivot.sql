WITH kpis AS ({{ monthly_kpis }})
SELECT dates.month_end_date,
    a.revenue AS revenue_actual, b.revenue AS revenue_budget, a.cogs AS cogs_actual, b.cogs AS cogs_budget,
    a.opex AS opex_actual, b.opex AS opex_budget, a.ebitda AS ebitda_actual, b.ebitda AS ebitda_budget
FROM (SELECT DISTINCT month_end_date FROM kpis) dates
LEFT JOIN kpis a ON a.month_end_date IS NOT DISTINCT FROM dates.month_end_date AND a.scenario = 'ACTUAL'
LEFT JOIN kpis b ON b.month_end_date IS NOT DISTINCT FROM dates.month_end_date AND b.scenario = 'BUDGET'

WITH {{ shared/sales }}
SELECT month_end_date, entity, product, sales_rows, actual_revenue,
    {{ shared/rounded }} AS budget_revenue
FROM scenario_revenue
WHERE scenario = 'BUDGET'

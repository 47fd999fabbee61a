WITH {{ shared/sales }}
SELECT month_end_date, scenario, entity, 'Sales' AS cost_center, product, revenue_account AS account_code,
    {{ shared/rounded }} AS amount
FROM scenario_revenue JOIN dim_entity USING (entity) JOIN dim_product USING (product)
WHERE revenue_account IS NOT NULL

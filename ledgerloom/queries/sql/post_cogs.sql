WITH {{ shared/sales }},
parts AS (
    SELECT *, unnest(['5001', '5002', '5003']) AS account_code, unnest([62, 28, 10]) AS part,
        unnest(if(scenario = 'ACTUAL' AND year(month_end_date) IN (2022, 2023), [106, 100, 108], [100, 100, 100]))
            AS markup
    FROM scenario_revenue JOIN dim_entity USING (entity) JOIN dim_product USING (product)
    WHERE cogs_rate IS NOT NULL
)
SELECT month_end_date, scenario, entity, 'Operations' AS cost_center, product, account_code,
    {{ shared/rounded }} AS amount
FROM (
    SELECT * REPLACE (-cents * (cogs_rate * 1000000)::BIGINT * part * markup AS cents, divisor * 10000000000 AS divisor)
    FROM parts
)

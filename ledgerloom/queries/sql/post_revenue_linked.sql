WITH {{ shared/sales }},
totals AS (
    SELECT month_end_date, scenario, entity, divisor, sum(cents) AS cents
    FROM scenario_revenue JOIN dim_entity USING (entity)
    GROUP BY ALL
),
shares AS (
    SELECT *, unnest(['6004', '6006']) AS account_code, unnest([
        CASE WHEN scenario = 'BUDGET' THEN 720 WHEN year(month_end_date) < 2021 THEN 550 ELSE 650 END,
        CASE WHEN scenario = 'BUDGET' THEN 200 WHEN month_end_date BETWEEN '2020-04-01' AND '2020-06-30' THEN 62
            WHEN year(month_end_date) = 2020 THEN 100 WHEN year(month_end_date) = 2021 THEN 150 ELSE 200 END
    ]) AS basis_points
    FROM totals
)
SELECT month_end_date, scenario, entity, 'Sales' AS cost_center, '' AS product, account_code,
    {{ shared/rounded }} AS amount
FROM (SELECT * REPLACE (-cents * basis_points AS cents, divisor * 10000 AS divisor) FROM shares)

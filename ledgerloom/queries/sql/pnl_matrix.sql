WITH {{ shared/ledger }},
nodes AS (
    SELECT year, depth, if(depth >= 1, level1, NULL) AS level1, if(depth >= 2, level2, NULL) AS level2,
        if(depth = 3, account_code, NULL) AS account_code, booked, is_actual, is_budget
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM reported LEFT JOIN dim_account USING (account_code))
)
SELECT year, depth, level1, level2, account_code, {{ shared/actual_and_budget }}, {{ shared/variance }}
FROM nodes
GROUP BY year, depth, level1, level2, account_code

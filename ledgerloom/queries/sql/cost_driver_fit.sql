WITH {{ shared/ledger }},
actuals AS (SELECT * FROM reported WHERE is_actual AND amount IS NOT NULL),
revenues AS (SELECT entity, month_end, sum(amount) AS x FROM actuals WHERE number BETWEEN 4000 AND 4999 GROUP BY ALL),
costs AS (
    SELECT entity, month_end, number, -sum(amount) AS y FROM actuals WHERE number BETWEEN 5000 AND 6999 GROUP BY ALL
)
SELECT entity, number AS account_number, count(*) AS months, regr_intercept(y, x) AS fixed_cost,
    regr_slope(y, x) AS variable_rate, if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM revenues JOIN costs USING (entity, month_end)
GROUP BY entity, number
HAVING count(*) >= 12 AND count(DISTINCT x) > 1

WITH {{ shared/ledger }}
SELECT month_end_date, scenario, entity, cost_center, product, account_code, amount, count(*) AS copies,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, sum(amount) - amount AS excess_amount
FROM ledger
WHERE amount IS NOT NULL
GROUP BY month_end_date, scenario, entity, cost_center, product, account_code, amount
HAVING count(*) > 1

WITH {{ shared/ledger }}
SELECT month_end_date, scenario, entity, cost_center, product, account_code, count(*) AS row_count
FROM ledger
GROUP BY ALL
HAVING count(*) > 1
ORDER BY row_count DESC

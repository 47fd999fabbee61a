WITH {{ shared/ledger }},
grouped AS (
    SELECT *,
        CASE number // 1000 WHEN 4 THEN 'Revenue' WHEN 5 THEN 'COGS' WHEN 6 THEN 'OPEX' END AS range_group,
        CASE WHEN account_code IN ('4001', '4002', '4010') THEN 'Revenue'
            WHEN account_code IN ('5001', '5002', '5003') THEN 'COGS'
            WHEN account_code IN ('6001', '6002', '6003', '6004', '6005', '6006') THEN 'OPEX' END AS list_group,
        CASE pnl_group WHEN 'Revenue' THEN 'Revenue' WHEN 'COGS' THEN 'COGS' WHEN 'Opex' THEN 'OPEX' END AS chart_group
    FROM ledger LEFT JOIN dim_account USING (account_code)
)
SELECT account_code, range_group, list_group, chart_group,
    range_group IS NOT DISTINCT FROM list_group AND range_group IS NOT DISTINCT FROM chart_group AS agree,
    count(*) AS row_count, coalesce(sum(amount) FILTER (scenario = 'ACTUAL'), 0) AS actual_amount
FROM grouped
GROUP BY account_code, range_group, list_group, chart_group

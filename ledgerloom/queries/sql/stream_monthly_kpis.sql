WITH {{ shared/ledger }}
SELECT entity, month_end_date, scenario,
    coalesce(sum(amount) FILTER (account_code IN ('4001', '4002', '4010')), 0) AS revenue,
    coalesce(sum(amount) FILTER (account_code IN ('5001', '5002', '5003')), 0) AS cogs,
    coalesce(sum(amount) FILTER (account_code IN ('6001', '6002', '6003', '6004', '6005', '6006')), 0) AS opex,
    revenue + cogs + opex AS ebitda, count(*) AS row_count
FROM ledger
GROUP BY entity, month_end_date, scenario

WITH {{ shared/ledger }}
SELECT month_end_date, scenario,
    sum(if(account_code IN ('4001', '4002', '4010'), amount, 0)) AS revenue,
    sum(if(account_code IN ('5001', '5002', '5003'), amount, 0)) AS cogs,
    sum(if(account_code IN ('6001', '6002', '6003', '6004', '6005', '6006'), amount, 0)) AS opex,
    revenue + cogs + opex AS ebitda
FROM ledger
GROUP BY month_end_date, scenario

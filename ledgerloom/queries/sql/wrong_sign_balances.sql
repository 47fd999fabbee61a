WITH {{ shared/ledger }}
SELECT entity, month_end, scenario, account_code, account_name, natural_sign, sum(booked) AS amount,
    count(*) AS row_count
FROM reported JOIN dim_account USING (account_code)
GROUP BY entity, month_end, scenario, account_code, account_name, natural_sign
HAVING sign(sum(booked)) = -natural_sign

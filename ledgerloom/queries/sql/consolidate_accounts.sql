WITH {{ shared/ledger }}
SELECT year, scenario, account_code, month_number, sum(booked) AS amount FROM reported GROUP BY ALL

WITH {{ shared/ledger }}
SELECT month_end_date, year, month_number, quarter, scenario, account_code, amount FROM ledger

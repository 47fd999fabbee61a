WITH {{ shared/ledger }}
SELECT strftime(month_end, '%Y%m%d')::INT AS date_key, month_end AS month_end_date, year, month_number,
    strftime(month_end, '%b') AS month_name, 'Q' || quarter(month_end) AS quarter,
    make_date(year, month_number, 1) AS month_start_date, strftime(month_end, '%Y-%m') AS year_month
FROM calendar

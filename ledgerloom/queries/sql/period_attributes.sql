WITH {{ shared/statements }}
SELECT workbook_id, sheet, row_idx, year, month_number, strftime(month_end_date, '%b') AS month, month_start_date,
    month_end_date, quarter, strftime(month_end_date, '%Y-%m') AS year_month
FROM statement_facts

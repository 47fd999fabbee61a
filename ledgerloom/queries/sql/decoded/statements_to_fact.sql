WITH {{ shared/statements }}
SELECT workbook_id AS file_id, sheet, row_idx, account, line_item, scenario, year,
    strftime(month_end_date, '%b') AS month,
    month_number, month_start_date, month_end_date, quarter, amount
FROM statement_facts

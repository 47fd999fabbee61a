WITH {{ shared/statements }}
SELECT workbook_id, sheet, row_idx, account, line_item, scenario, year, strftime(month_end_date, '%b') AS month,
    month_number, amount
FROM statement_facts

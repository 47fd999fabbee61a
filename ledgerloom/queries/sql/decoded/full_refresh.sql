WITH {{ shared/versions }}
SELECT entity, workbook_id AS file_id, sheet, row_idx, month_end_date, year, month_number, quarter,
    strftime(month_end_date, '%Y-%m') AS year_month, scenario, account AS account_code, line_item, amount
FROM latest_facts

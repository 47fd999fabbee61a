WITH {{ shared/statements }}
SELECT workbook_id, sheet, row_idx, raws[1] AS account, raws[2] AS line_item,
    {{ shared/month_amounts }},
    is_account_row, scenario, year
FROM statement_rows

WITH {{ shared/statements }}
SELECT workbook_id, sheet, row_idx, year, lower(trims[2]) AS label, pnl_group AS known_group
FROM statement_rows LEFT JOIN dim_account ON account_code = trims[1]
WHERE is_account_row AND trims[2] <> ''

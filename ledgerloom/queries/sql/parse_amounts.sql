WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, col_idx, raw AS raw_text, amount
FROM all_cells JOIN sheets USING (workbook_id, sheet)
WHERE scenario IS NOT NULL AND col_idx >= 2 AND raw IS NOT NULL

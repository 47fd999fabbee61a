WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, trims[1] AS title FROM all_rows WHERE row_idx < 3 AND trims[1] <> ''

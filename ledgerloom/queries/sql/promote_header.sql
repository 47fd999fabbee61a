WITH {{ shared/tables }}
SELECT workbook_id, sheet, row_idx, col_idx, column_name, raw AS value
FROM body JOIN kept USING (workbook_id, sheet, col_idx)

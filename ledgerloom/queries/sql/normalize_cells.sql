WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, col_idx, coalesce(trimmed, '') AS cell_text, is_account_row
FROM all_cells JOIN all_rows USING (workbook_id, sheet, row_idx)

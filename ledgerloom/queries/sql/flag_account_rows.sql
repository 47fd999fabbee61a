WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, coalesce(is_account_row, false) AS is_account_row
FROM sheet_rows LEFT JOIN all_rows USING (workbook_id, sheet, row_idx)
WHERE row_idx IS NOT NULL

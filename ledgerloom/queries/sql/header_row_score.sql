WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, coalesce(score, 0) AS score
FROM sheet_rows LEFT JOIN all_rows USING (workbook_id, sheet, row_idx)
WHERE row_idx < 60

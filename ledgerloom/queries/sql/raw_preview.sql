WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, lower(trim(regexp_replace(sheet, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS safe_name,
    string_agg(coalesce(raw, ''), '|' ORDER BY col_idx) AS row_text
FROM sheet_rows LEFT JOIN all_cells USING (workbook_id, sheet, row_idx)
WHERE row_idx < 35 AND (sheet ILIKE '%Actual P&L 2024%' OR sheet ILIKE '%Budget P&L 2024%')
GROUP BY workbook_id, sheet, row_idx

WITH {{ shared/sheets }}
SELECT workbook_id, sheet, col_idx, 'Column' || (col_idx + 1) AS column_name,
    CASE WHEN bool_and(raw IS NULL) THEN 'missing' WHEN bool_and(trimmed IS NOT DISTINCT FROM '') THEN 'whitespace' END
        AS blank_kind
FROM all_cells
GROUP BY workbook_id, sheet, col_idx
HAVING blank_kind IS NOT NULL

{{ shared/sheets }},
-- The cells below each header, and the columns that are not blank there.
body AS (
    SELECT all_cells.*
    FROM all_cells JOIN all_rows USING (workbook_id, sheet, row_idx) JOIN sheets USING (workbook_id, sheet)
    WHERE has_value AND row_idx > header_row
),
kept AS (
    SELECT workbook_id, sheet, col_idx, header_row, coalesce(trimmed, '') AS column_name, says_month,
        col_idx = min(col_idx) FILTER (says_account) OVER same_sheet AS is_account_column,
        col_idx = min(col_idx) FILTER (says_line_item) OVER same_sheet AS is_line_item_column
    FROM all_cells
    JOIN sheets USING (workbook_id, sheet)
    SEMI JOIN (
        SELECT workbook_id, sheet, col_idx
        FROM body
        GROUP BY ALL
        HAVING NOT bool_and(raw IS NULL) AND NOT bool_and(trimmed IS NOT DISTINCT FROM '')
    ) USING (workbook_id, sheet, col_idx)
    WHERE row_idx = header_row
    WINDOW same_sheet AS (PARTITION BY workbook_id, sheet)
)

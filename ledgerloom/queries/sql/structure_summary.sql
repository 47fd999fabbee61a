WITH {{ shared/sheets }},
details AS (
    SELECT workbook_id, sheet, count(*) AS rows_after_start, count(*) FILTER (is_account_row) AS account_rows,
        count(*) FILTER (NOT is_account_row) AS non_account_rows, if(width IN (14, 15), 12, 0) AS month_cols,
        width = 15 AS has_total,
        array_to_string((list(raws[1] ORDER BY row_idx) FILTER (is_account_row))[:5], '|') AS sample_accounts,
        array_to_string((list(coalesce(raws[2], '') ORDER BY row_idx) FILTER (is_account_row))[:5], '|') AS sample_lines
    FROM all_rows JOIN sheets USING (workbook_id, sheet)
    WHERE has_value AND row_idx >= start_row
    GROUP BY workbook_id, sheet, width
)
SELECT workbook_id, sheet, height AS n_rows, width AS n_cols, start_row, details.* EXCLUDE (workbook_id, sheet),
    if(start_row IS NULL, 'no_account_row', NULL) AS error
FROM sheets LEFT JOIN details USING (workbook_id, sheet)
WHERE scenario IS NOT NULL

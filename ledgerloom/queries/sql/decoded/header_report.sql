WITH {{ shared/sheets }},
joined AS (
    SELECT workbook_id, sheet,
        string_agg(trimmed, ' | ' ORDER BY row_idx) FILTER (row_idx < 3 AND col_idx = 0 AND trimmed <> '') AS banners,
        string_agg(raw, ' | ' ORDER BY col_idx) FILTER (row_idx = table_header_row) AS headings
    FROM all_cells JOIN sheets USING (workbook_id, sheet)
    GROUP BY ALL
)
SELECT workbook_id AS file_id, sheet_idx, sheet,
    CASE WHEN sheet IN ('Actual P&L 2021', 'Actual_P_L_2021') THEN 'skipped'
        WHEN sheet ILIKE '%actual%' OR sheet ILIKE '%budget%' THEN 'statement' ELSE 'structured' END AS kind,
    if(kind = 'statement', coalesce(banners, ''), NULL) AS titles,
    if(kind = 'statement', data_row, NULL) AS data_row,
    if(kind = 'structured', table_header_row, NULL) AS header_row,
    if(kind = 'structured', coalesce(headings, ''), NULL) AS header_text
FROM sheets LEFT JOIN joined USING (workbook_id, sheet)

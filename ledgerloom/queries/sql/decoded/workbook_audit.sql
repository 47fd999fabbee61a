WITH {{ shared/tables }},
heights AS (SELECT workbook_id, sheet, count(DISTINCT row_idx) AS body_rows FROM body GROUP BY ALL),
widths AS (SELECT workbook_id, sheet, count(*) AS kept_cols, count(says_month) AS months FROM kept GROUP BY ALL)
SELECT workbook_id AS file_id, sheet_idx, sheet, height AS raw_rows, width AS raw_cols, header_row, header_score,
    if(header_row IS NULL, NULL, coalesce(body_rows, 0)) AS table_rows,
    if(header_row IS NULL, NULL, coalesce(kept_cols, 0)) AS table_cols,
    if(header_row IS NULL, NULL, coalesce(months, 0)) AS month_cols
FROM sheets LEFT JOIN heights USING (workbook_id, sheet) LEFT JOIN widths USING (workbook_id, sheet)

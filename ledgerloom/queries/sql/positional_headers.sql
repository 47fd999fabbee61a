WITH {{ shared/sheets }}
SELECT workbook_id, sheet, col_idx,
    CASE WHEN col_idx = 0 THEN 'Account' WHEN col_idx = 1 THEN 'Line Item'
        WHEN width NOT IN (14, 15) THEN 'Col' || (col_idx + 1) WHEN col_idx = 14 THEN 'Total'
        ELSE strftime(make_date(2000, col_idx - 1, 1), '%b') END AS column_name
FROM (SELECT *, unnest(range(width))::INT AS col_idx FROM sheets WHERE scenario IS NOT NULL)

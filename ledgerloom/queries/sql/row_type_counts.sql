WITH {{ shared/tables }},
codes AS (SELECT body.* FROM body JOIN kept USING (workbook_id, sheet, col_idx) WHERE is_account_column),
labels AS (SELECT body.* FROM body JOIN kept USING (workbook_id, sheet, col_idx) WHERE is_line_item_column)
SELECT workbook_id, sheet, count(*) AS rows_total, count(*) FILTER (codes.is_code) AS rows_account,
    count(*) FILTER (
        NOT codes.is_code AND regexp_matches(labels.trimmed, '\p{Lu}') AND NOT regexp_matches(labels.trimmed, '\p{Ll}')
    ) AS rows_section,
    count(*) FILTER (
        NOT codes.is_code AND regexp_matches(labels.trimmed, '(?i)^Total|Gross Profit|EBITDA|Net Income')
    ) AS rows_subtotal,
    count(*) FILTER (NOT codes.is_code) AS rows_non_account
FROM codes JOIN labels USING (workbook_id, sheet, row_idx)
GROUP BY workbook_id, sheet

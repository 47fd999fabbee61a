WITH {{ shared/sheets }}
SELECT workbook_id, sheet, row_idx, raws[1] AS account, raws[2] AS line_item,
    if(len(codes) = 1, codes[1], NULL) AS likely_code, list_sum(amounts[3:14]) AS months_sum
FROM (
    SELECT *, list_filter(regexp_extract_all(raws[1], '[0-9]+'), lambda run: length(run) BETWEEN 3 AND 6) AS codes
    FROM all_rows JOIN sheets USING (workbook_id, sheet)
    WHERE scenario IS NOT NULL AND width IN (14, 15)
)
WHERE NOT is_account_row AND months_sum IS NOT NULL
    AND NOT regexp_matches(coalesce(trims[2], ''), '(?i)^Total|Gross Profit|EBITDA|Net Income')

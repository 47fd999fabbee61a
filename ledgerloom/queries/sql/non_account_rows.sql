WITH {{ shared/statements }}
SELECT workbook_id, sheet, row_idx, raws[1] AS account, raws[2] AS line_item,
    coalesce(regexp_matches(trims[2], '\p{Lu}') AND NOT regexp_matches(trims[2], '\p{Ll}'), false) AS is_section,
    coalesce(regexp_matches(trims[2], '(?i)^Total|Gross Profit|EBITDA|Net Income'), false) AS is_subtotal,
    {{ shared/month_amounts }}
FROM statement_rows
WHERE NOT is_account_row

WITH {{ shared/statements }}
SELECT workbook_id, sheet, row_idx, trims[1] AS account, coalesce(list_sum(amounts[3:14]), 0) AS months_sum,
    (12 - list_count(amounts[3:14]))::INT AS null_months, amounts[15] AS stated_total,
    stated_total - months_sum AS difference
FROM statement_rows
WHERE is_account_row AND width = 15 AND (stated_total IS NULL OR abs(difference) > 6.50)

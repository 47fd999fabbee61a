WITH {{ shared/sheets }},
headings AS (
    SELECT * FROM all_cells JOIN sheets USING (workbook_id, sheet) WHERE scenario IS NOT NULL AND row_idx = header_row
),
label_columns AS (
    SELECT workbook_id, sheet, min(col_idx + 1) FILTER (says_account) AS account_at,
        min(col_idx + 1) FILTER (says_line_item) AS label_at
    FROM headings
    GROUP BY ALL
),
month_columns AS (
    SELECT workbook_id, sheet, header_row, scenario, last_day(make_date(year, says_month, 1)) AS month_end_date,
        min(col_idx + 1) AS amount_at
    FROM headings
    WHERE says_month IS NOT NULL
    GROUP BY ALL
)
SELECT workbook_id, sheet, row_idx, month_end_date, 'Q' || quarter(month_end_date) AS quarter,
    strftime(month_end_date, '%Y-%m') AS year_month, scenario, trims[account_at] AS account,
    raws[label_at] AS line_item, amounts[amount_at] AS amount
FROM all_rows JOIN label_columns USING (workbook_id, sheet) JOIN month_columns USING (workbook_id, sheet)
WHERE row_idx > header_row AND regexp_full_match(trims[account_at], '[0-9]{3,6}')

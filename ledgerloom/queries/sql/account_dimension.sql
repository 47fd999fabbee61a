WITH {{ shared/statements }}
SELECT *, (row_number() OVER (ORDER BY account::INT, account))::INT AS sort_order
FROM (
    SELECT trims[1] AS account,
        last(trims[2] ORDER BY year, arrived_at, workbook_id, sheet_idx, row_idx) FILTER (trims[2] <> '') AS line_item
    FROM statement_rows JOIN sheet_uploads USING (workbook_id)
    WHERE is_account_row
    GROUP BY trims[1]
)

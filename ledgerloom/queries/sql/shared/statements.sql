{{ shared/sheets }},
-- The rows of the usable statements, and one fact per account row and month.
statement_rows AS (
    SELECT *
    FROM all_rows JOIN sheets USING (workbook_id, sheet)
    WHERE usable AND has_value AND row_idx >= start_row
),
statement_facts AS (
    SELECT workbook_id, sheet, sheet_idx, row_idx, trims[1] AS account, raws[2] AS line_item, scenario, year,
        m::INT AS month_number, make_date(year, m, 1) AS month_start_date,
        last_day(make_date(year, m, 1)) AS month_end_date, 'Q' || ((m + 2) // 3) AS quarter, amounts[m + 2] AS amount
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM statement_rows WHERE is_account_row)
)

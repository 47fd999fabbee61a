WITH {{ shared/statements }},
lines AS (
    SELECT workbook_id, sheet, row_idx, is_account_row, trims[2] AS label,
        NOT is_account_row AND coalesce(trims[2] ILIKE 'total%', false) AS is_total,
        unnest(range(1, 13))::INT AS month_number, unnest(amounts[3:14]) AS stated
    FROM statement_rows
),
sections AS (
    SELECT *, if(is_account_row, coalesce(stated, 0), 0) AS counted, (is_account_row AND stated IS NULL)::INT AS lost,
        sum(is_total::INT) OVER (PARTITION BY workbook_id, sheet, month_number ORDER BY row_idx) - is_total::INT
            AS section
    FROM lines
),
covered AS (
    SELECT *, if(is_total, sum(counted) OVER in_section, sum(counted) OVER in_sheet) AS computed,
        if(is_total, sum(lost) OVER in_section, sum(lost) OVER in_sheet)::BIGINT AS null_cells
    FROM sections
    WINDOW in_sheet AS (PARTITION BY workbook_id, sheet, month_number ORDER BY row_idx),
        in_section AS (PARTITION BY workbook_id, sheet, month_number, section ORDER BY row_idx)
)
SELECT workbook_id, sheet, row_idx, month_number, label, stated, computed, stated - computed AS difference, null_cells
FROM covered
WHERE is_total OR (NOT is_account_row AND lower(label) IN ('gross profit', 'ebitda', 'net income'))

WITH {{ shared/tables }},
examples AS (
    SELECT workbook_id, sheet, col_idx, list(trimmed ORDER BY first_row)[:3] AS earliest
    FROM (
        SELECT workbook_id, sheet, col_idx, trimmed, min(row_idx) AS first_row
        FROM body
        WHERE trimmed <> ''
        GROUP BY ALL
    )
    GROUP BY workbook_id, sheet, col_idx
)
SELECT workbook_id, sheet, col_idx, column_name, avg((raw IS NULL)::INT) AS null_fraction,
    count(DISTINCT raw) AS distinct_count, earliest[1] AS example_1, earliest[2] AS example_2, earliest[3] AS example_3
FROM body JOIN kept USING (workbook_id, sheet, col_idx) LEFT JOIN examples USING (workbook_id, sheet, col_idx)
GROUP BY ALL

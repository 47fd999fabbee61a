WITH {{ shared/sheets }},
headers AS (
    SELECT workbook_id, sheet, table_header_row, list_transform(trims, lambda heading: lower(heading)) AS headings
    FROM all_rows JOIN sheets USING (workbook_id, sheet)
    WHERE sheet = 'FactPnL_Monthly' AND row_idx = table_header_row
),
found AS (
    SELECT workbook_id, row_idx, list_transform(
        ['monthenddate', 'scenario', 'entity', 'costcenter', 'product', 'accountcode', 'amount'],
        lambda heading: nullif(trims[list_position(headings, heading)], '')
    ) AS field
    FROM all_rows JOIN headers USING (workbook_id, sheet)
    WHERE row_idx > table_header_row AND has_value
)
SELECT workbook_id AS file_id, row_idx,
    if(regexp_full_match(field[1], '\d{4}-\d\d-\d\d( \d\d?:\d\d(:\d\d(\.\d+)?)?)?'),
        try_cast(field[1] AS TIMESTAMP), NULL)::DATE AS month_end_date,
    field[2] AS scenario, field[3] AS entity, field[4] AS cost_center, field[5] AS product, field[6] AS account_code,
    if(regexp_full_match(field[7], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field[7] AS DECIMAL(18, 2)), NULL)
        AS amount,
    (field[1] IS NULL OR month_end_date IS NOT NULL) AND (field[7] IS NULL OR amount IS NOT NULL) AS valid
FROM found

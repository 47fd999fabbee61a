-- Every position of every sheet with its trimmed text and amount, and every sheet with its layout.
shapes AS (
    SELECT workbook_id, sheet, sheet_idx, coalesce(max(row_idx) + 1, 0) AS height, max(len(cells))::INT AS width,
        regexp_extract(
            lower(sheet),
            '^[\t-\r\x85\pZ]*(actual|budget)[\t-\r\x85\pZ]+p&l[\t-\r\x85\pZ]+([0-9]{4})[\t-\r\x85\pZ]*$',
            ['scenario', 'year']
        ) AS named
    FROM sheet_rows
    GROUP BY workbook_id, sheet, sheet_idx
),
positions AS (
    SELECT workbook_id, sheet, row_idx, unnest(range(width))::INT AS col_idx, unnest(cells) AS raw
    FROM sheet_rows JOIN shapes USING (workbook_id, sheet)
),
texts AS (
    SELECT *,
        regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
        regexp_replace(translate(raw, '(),', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits
    FROM positions
),
all_cells AS (
    SELECT * EXCLUDE (digits),
        coalesce(regexp_full_match(trimmed, '[0-9]{3,6}'), false) AS is_code,
        upper(trimmed) = 'ACCOUNT' AS says_account,
        replace(upper(trimmed), ' ', '') IN ('LINEITEM', 'LINEITEMS') AS says_line_item,
        list_position(
            ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(trimmed)
        )::INT AS says_month,
        (CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(digits AS DECIMAL(18, 2)) * if(trimmed LIKE '(%)', -1, 1)
        END)::DECIMAL(18, 2) AS amount
    FROM texts
),
all_rows AS (
    SELECT workbook_id, sheet, row_idx,
        count(raw) > 0 AS has_value,
        bool_or(is_code AND col_idx = 0) AS is_account_row,
        list(raw ORDER BY col_idx) AS raws,
        list(trimmed ORDER BY col_idx) AS trims,
        list(amount ORDER BY col_idx) AS amounts,
        (if(bool_or(says_account), 4, 0) + if(bool_or(says_line_item), 4, 0)
            + if(bool_or(upper(trimmed) = 'TOTAL'), 2, 0) + count(says_month))::INT AS score
    FROM all_cells
    GROUP BY workbook_id, sheet, row_idx
),
landmarks AS (
    SELECT workbook_id, sheet,
        min(row_idx) FILTER (is_account_row AND row_idx < 80) AS start_row,
        first(row_idx ORDER BY score DESC, row_idx) FILTER (score > 0 AND row_idx < 60) AS header_row,
        max(score) FILTER (score > 0 AND row_idx < 60) AS header_score,
        min(row_idx) FILTER (
            row_idx < 60 AND regexp_full_match(trims[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        ) AS data_row,
        min(row_idx) FILTER (row_idx < 30 AND keywords >= 2) AS keyword_row
    FROM (
        SELECT *, len(list_filter(
            ['account', 'scenario', 'amount', 'month', 'monthend', 'monthenddate',
                'date', 'year', 'quarter', 'department', 'product', 'entity'],
            lambda keyword: contains(lower(array_to_string(raws, ' ')), keyword)
        )) AS keywords
        FROM all_rows
    )
    GROUP BY workbook_id, sheet
),
sheets AS (
    SELECT * EXCLUDE (named, keyword_row),
        CASE named.scenario WHEN 'actual' THEN 'Actual' WHEN 'budget' THEN 'Budget' END AS scenario,
        try_cast(named.year AS INT) AS year,
        coalesce(keyword_row, 0) AS table_header_row,
        named.scenario <> '' AND width IN (14, 15) AND start_row IS NOT NULL AS usable
    FROM shapes LEFT JOIN landmarks USING (workbook_id, sheet)
)

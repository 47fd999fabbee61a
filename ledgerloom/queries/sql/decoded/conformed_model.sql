WITH {{ shared/sheets }},
accepted AS (
    SELECT file_id, row_idx, month_end_date, upper(scenario) AS scenario, loaded.entity, cost_center,
        coalesce(product, '') AS product, account_code, amount, arrived_at AS loaded_at
    FROM ({{ decoded/structured_table_load }}) loaded JOIN sheet_uploads ON workbook_id = file_id
    WHERE valid AND month_end_date IS NOT NULL AND scenario IS NOT NULL AND loaded.entity IS NOT NULL
        AND account_code IS NOT NULL
),
chart_headers AS (
    SELECT workbook_id, sheet, table_header_row, list_transform(trims, lambda heading: lower(heading)) AS headings
    FROM all_rows JOIN sheets USING (workbook_id, sheet)
    WHERE sheet = 'DimAccount' AND row_idx = table_header_row
),
chart AS (
    SELECT nullif(trims[list_position(headings, 'accountcode')], '') AS account_code,
        nullif(trims[list_position(headings, 'accountname')], '') AS account_name,
        nullif(trims[list_position(headings, 'pnlgroup')], '') AS pnl_group
    FROM all_rows JOIN chart_headers USING (workbook_id, sheet) JOIN sheet_uploads USING (workbook_id)
    WHERE row_idx > table_header_row
    QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY arrived_at DESC, workbook_id DESC, row_idx DESC) = 1
)
SELECT * EXCLUDE (amount, loaded_at), amount, loaded_at
FROM accepted LEFT JOIN chart USING (account_code)
QUALIFY rank() OVER (PARTITION BY entity, scenario, month_end_date ORDER BY loaded_at DESC, file_id DESC) = 1

WITH {{ shared/tables }}
SELECT workbook_id, sheet, col_idx, header_row, column_name,
    CASE WHEN is_account_column THEN 'account' WHEN is_line_item_column THEN 'line_item'
        WHEN says_month IS NOT NULL THEN 'month' ELSE 'other' END AS role,
    says_month AS month_number
FROM kept

SELECT entity, file_id, sheet, row_idx, month_end_date, scenario, account_code, amount FROM ({{ decoded/full_refresh }})

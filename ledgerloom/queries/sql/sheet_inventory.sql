WITH {{ shared/sheets }}
SELECT workbook_id, sheet, sheet_idx, height AS n_rows, width AS n_cols,
    if(sheet ILIKE '%actual%' OR sheet ILIKE '%budget%', 'statement', 'structured') AS kind, scenario, year
FROM sheets

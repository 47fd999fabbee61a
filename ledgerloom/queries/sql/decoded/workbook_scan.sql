-- Like all SQL in this folder, this reads the files' contents from sheet_rows and sheet_uploads.
WITH {{ shared/sheets }}
SELECT workbook_id AS file_id, sheet_idx, sheet, row_idx, col_idx, raw AS value,
    if(raw IS NULL, 'empty', 'cell') AS status
FROM sheets LEFT JOIN (SELECT * FROM all_cells WHERE raw IS NOT NULL) USING (workbook_id, sheet)

WITH {{ shared/sheets }}
SELECT workbook_id, sheet, data_row, data_row + 1 AS data_row_number FROM sheets

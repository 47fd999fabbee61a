WITH {{ shared/sheets }}
SELECT workbook_id, sheet, header_row, header_score FROM sheets

WITH {{ shared/sheets }}
SELECT workbook_id, sheet, table_header_row AS header_row FROM sheets

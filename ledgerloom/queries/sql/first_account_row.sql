WITH {{ shared/sheets }}
SELECT workbook_id, sheet, start_row FROM sheets WHERE scenario IS NOT NULL

WITH {{ shared/sheets }}
SELECT workbook_id, sheet, scenario, year FROM sheets WHERE scenario IS NOT NULL

SELECT workbook_id, sheet, if(sheet IN ('Actual P&L 2021', 'Actual_P_L_2021'), 'skipped', kind) AS kind
FROM ({{ sheet_inventory }})

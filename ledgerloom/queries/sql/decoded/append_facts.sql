-- Holds where the workbook files and the uploads have the same contents.
SELECT unnest(['upload', 'file']) AS source, * RENAME (file_id AS workbook_id) FROM ({{ decoded/statements_to_fact }})

WITH {{ shared/sheets }}
SELECT width, header_row, start_row, usable, count(*) AS sheets, count(DISTINCT entity) AS entities,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM sheets JOIN sheet_uploads USING (workbook_id)
WHERE scenario IS NOT NULL
GROUP BY ALL

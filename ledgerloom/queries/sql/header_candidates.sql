WITH {{ shared/sheets }}
SELECT workbook_id, sheet,
    (row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY score DESC, row_idx))::INT AS rank,
    row_idx, score, array_to_string(list_transform(trims[:15], lambda cell: coalesce(cell, '')), '|') AS preview
FROM all_rows
WHERE row_idx < 60 AND score > 0
QUALIFY rank <= 10

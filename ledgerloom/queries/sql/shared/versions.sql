{{ shared/statements }},
-- The versions of each entity's statements, and the facts of the last ones.
versions AS (
    SELECT *,
        lag(workbook_id) OVER history AS previous_workbook_id,
        lead(workbook_id) OVER history IS NULL AS is_latest
    FROM (
        SELECT DISTINCT entity, scenario, year, workbook_id, arrived_at
        FROM sheets JOIN sheet_uploads USING (workbook_id)
        WHERE usable
    )
    WINDOW history AS (PARTITION BY entity, scenario, year ORDER BY arrived_at, workbook_id)
),
latest_facts AS (
    SELECT entity, statement_facts.* REPLACE (upper(statement_facts.scenario) AS scenario)
    FROM statement_facts JOIN versions USING (workbook_id, scenario, year)
    WHERE is_latest
)

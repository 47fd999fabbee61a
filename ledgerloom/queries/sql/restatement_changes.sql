WITH {{ shared/versions }},
stated AS (
    SELECT workbook_id, scenario, year, account, month_end_date, sum(amount) AS amount FROM statement_facts GROUP BY ALL
),
newer AS (
    SELECT entity, workbook_id, previous_workbook_id, scenario, account, month_end_date, amount, true AS listed
    FROM versions JOIN stated USING (workbook_id, scenario, year)
    WHERE previous_workbook_id IS NOT NULL
),
older AS (
    SELECT entity, v.workbook_id, previous_workbook_id, v.scenario, account, month_end_date, amount, true AS listed
    FROM versions v JOIN stated s ON (s.workbook_id, s.scenario, s.year) = (v.previous_workbook_id, v.scenario, v.year)
)
SELECT entity, workbook_id, previous_workbook_id, upper(scenario) AS scenario, month_end_date, account AS account_code,
    older.amount AS old_amount, newer.amount AS new_amount,
    CASE WHEN older.listed IS NULL THEN 'added' WHEN newer.listed IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind
FROM newer FULL JOIN older USING (entity, workbook_id, previous_workbook_id, scenario, account, month_end_date)
WHERE change_kind <> 'changed' OR old_amount IS DISTINCT FROM new_amount

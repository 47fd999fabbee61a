WITH {{ shared/ledger }},
chart AS (SELECT * FROM dim_account WHERE pnl_group IN ('Revenue', 'COGS', 'Opex', 'Other')),
levels AS (
    SELECT (row_number() OVER (ORDER BY min(sort_order) NULLS LAST, level1 NULLS LAST))::INT AS step_order,
        'change' AS step_kind, level1 AS step
    FROM chart
    GROUP BY level1
),
bars AS (
    FROM levels
    UNION ALL SELECT 0, 'start', 'Budget'
    UNION ALL SELECT count(*)::INT + 1, 'end', 'Actual' FROM levels
),
steps AS (
    SELECT entity, year, step_order, step_kind, step,
        sum(CASE WHEN step_kind <> 'change' THEN if(upper(step) = scenario, booked, 0)
            WHEN step IS NOT DISTINCT FROM level1 THEN if(is_actual, booked, -booked) ELSE 0 END) AS amount
    FROM (
        SELECT *, unnest((SELECT list(bars) FROM bars), recursive := true) FROM reported JOIN chart USING (account_code)
    )
    GROUP BY ALL
)
SELECT *,
    if(step_kind = 'end', amount, sum(amount) OVER (PARTITION BY entity, year ORDER BY step_order)) AS running_total
FROM steps

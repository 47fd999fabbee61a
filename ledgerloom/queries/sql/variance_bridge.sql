WITH {{ shared/ledger }},
offered AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS step_order,
        unnest(['Budget', 'Revenue', 'COGS', 'Opex', 'Other', 'Actual']) AS step
    FROM reported JOIN dim_account USING (account_code)
    WHERE pnl_group IN ('Revenue', 'COGS', 'Opex', 'Other')
),
steps AS (
    SELECT entity, year, step_order, step,
        sum(CASE WHEN upper(step) = scenario THEN booked WHEN step = pnl_group THEN if(is_actual, booked, -booked)
            ELSE 0 END) AS amount
    FROM offered
    GROUP BY entity, year, step_order, step
)
SELECT *, if(step = 'Actual', amount, sum(amount) OVER (PARTITION BY entity, year ORDER BY step_order)) AS running_total
FROM steps

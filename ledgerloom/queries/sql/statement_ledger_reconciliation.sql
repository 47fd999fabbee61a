WITH {{ shared/versions }},
{{ shared/ledger }},
stated AS (
    SELECT entity, scenario, year, account::INT AS account_number, sum(coalesce(amount, 0)) AS statement_amount
    FROM latest_facts
    GROUP BY ALL
),
posted AS (
    SELECT entity, scenario, year, number AS account_number, sum(booked) AS ledger_amount
    FROM reported SEMI JOIN stated USING (entity, scenario, year)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(statement_amount, 0) - coalesce(ledger_amount, 0) AS difference,
    CASE WHEN ledger_amount IS NULL THEN 'statement_only' WHEN statement_amount IS NULL THEN 'ledger_only'
        ELSE 'both' END AS side
FROM stated FULL JOIN posted USING (entity, scenario, year, account_number)

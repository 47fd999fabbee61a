WITH RECURSIVE {{ shared/ledger }},
{{ shared/line_accounts }},
offered AS (
    SELECT *, unnest((SELECT list(line_code) FROM report_layout)) AS line_code
    FROM (SELECT entity, year, number, is_actual, is_budget, sum(booked) AS yearly FROM reported GROUP BY ALL)
),
taken AS (
    SELECT offered.*, if(line_accounts.number IS NULL, 0, yearly) AS booked
    FROM offered LEFT JOIN line_accounts USING (line_code, number)
)
SELECT entity, year, line_code, line_order, label, line_type, {{ shared/actual_and_budget }}, {{ shared/variance }}
FROM taken JOIN report_layout USING (line_code)
GROUP BY entity, year, line_code, line_order, label, line_type

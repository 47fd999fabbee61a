WITH RECURSIVE {{ shared/ledger }},
{{ shared/line_accounts }}
SELECT entity, cost_center, account_code, account_name, {{ shared/actual_and_budget }}, {{ shared/variance }}
FROM reported JOIN line_accounts USING (number) LEFT JOIN dim_account USING (account_code)
WHERE line_code = 'opex' AND month_end_date BETWEEN '2024-10-01' AND '2024-12-31'
GROUP BY entity, cost_center, account_code, account_name

WITH {{ shared/ledger }}
SELECT month_end_date, year, quarter, month_number, scenario,
    if(scenario = 'ACTUAL', 'ERP_GL', 'FP&A_BudgetTool') AS source_system, entity, cost_center, account_code,
    account_name,
    greatest(-sum(amount), 0) AS debit, greatest(sum(amount), 0) AS credit, coalesce(sum(amount), 0) AS net_amount
FROM ledger LEFT JOIN dim_account USING (account_code)
GROUP BY ALL

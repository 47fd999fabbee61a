SELECT month_end_date, year, quarter, month_number, scenario,
    if(scenario = 'ACTUAL', 'ERP_GL', 'FP&A_BudgetTool') AS source_system, entity, cost_center, account_code,
    account_name,
    greatest(-sum(amount), 0) AS debit, greatest(sum(amount), 0) AS credit, sum(amount) AS net_amount
FROM ({{ build_ledger }})
GROUP BY ALL

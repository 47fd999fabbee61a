WITH {{ shared/ledger }}
SELECT month_end_date, scenario, entity, cost_center, account_code, count(*) AS postings,
    greatest(-sum(amount), 0) AS debit, greatest(sum(amount), 0) AS credit, sum(amount) AS net_amount
FROM reported JOIN dim_entity USING (entity) JOIN dim_account USING (account_code)
WHERE month_end_date = month_end AND amount IS NOT NULL
GROUP BY ALL

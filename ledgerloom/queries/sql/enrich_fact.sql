WITH {{ shared/ledger }}
SELECT month_end_date, calendar.year, 'Q' || quarter(calendar.month_end) AS quarter, calendar.month_number, scenario,
    entity, region, cost_center, product, account_code, account_name, pnl_group, level1, level2, sort_order, amount
FROM ledger
LEFT JOIN dim_account USING (account_code)
LEFT JOIN dim_entity USING (entity)
LEFT JOIN calendar ON calendar.month_end = month_end_date

SELECT month_end_date, year(month_end_date)::INT AS year, 'Q' || quarter(month_end_date) AS quarter,
    month(month_end_date)::INT AS month_number, scenario, entity, cost_center, product, account_code,
    account_name, pnl_group, level1, level2, sort_order, amount
FROM (
    ({{ post_revenue }})
    UNION ALL ({{ post_cogs }})
    UNION ALL ({{ post_revenue_linked }})
    UNION ALL ({{ post_payroll }})
    UNION ALL ({{ post_fixed_costs }})
    UNION ALL ({{ post_interest }})
) LEFT JOIN dim_account USING (account_code)

WITH {{ shared/ledger }},
offered AS (
    SELECT *, unnest(range(1, 13))::INT AS m
    FROM reported JOIN dim_account USING (account_code)
    WHERE pnl_group IN ('Revenue', 'COGS', 'Opex', 'Other')
)
SELECT entity, year, scenario, m AS month_number,
    sum(if(offered.month_number = m AND pnl_group = 'Revenue', booked, 0)) AS total_revenue,
    sum(if(offered.month_number = m AND pnl_group = 'COGS', booked, 0)) AS total_cogs,
    total_revenue + total_cogs AS gross_profit,
    sum(if(offered.month_number = m AND pnl_group = 'Opex', booked, 0)) AS total_opex,
    gross_profit + total_opex AS ebitda,
    sum(if(offered.month_number = m AND pnl_group = 'Other', booked, 0)) AS total_other,
    ebitda + total_other AS net_income
FROM offered
GROUP BY entity, year, scenario, m

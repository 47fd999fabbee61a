WITH {{ shared/ledger }}
SELECT year, scenario, account_code, account_name, pnl_group,
    {{ shared/month_sums }}
FROM reported JOIN dim_account USING (account_code)
GROUP BY ALL

SELECT * EXCLUDE (loaded_at)
FROM fact_pnl
WHERE year(month_end_date) IN (2023, 2024)
    AND entity IN (SELECT entity FROM dim_entity WHERE region IN ('Northmark', 'Southmere', 'Eastvale'))
    AND account_code IN (SELECT account_code FROM dim_account WHERE pnl_group IN ('Revenue', 'COGS'))
    AND cost_center IN (SELECT cost_center FROM dim_cost_center WHERE cost_center IN ('Sales', 'Operations'))
    AND product IN (SELECT product FROM dim_product WHERE base_price >= 50)

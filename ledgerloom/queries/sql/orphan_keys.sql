WITH used (fact_table, column_name, value) AS (
    SELECT 'fact_pnl', 'entity', entity FROM fact_pnl
    UNION ALL SELECT 'fact_pnl', 'cost_center', cost_center FROM fact_pnl
    UNION ALL SELECT 'fact_pnl', 'product', product FROM fact_pnl WHERE product <> ''
    UNION ALL SELECT 'fact_pnl', 'account_code', account_code FROM fact_pnl
    UNION ALL SELECT 'sales_ops', 'entity', entity FROM sales_ops
    UNION ALL SELECT 'sales_ops', 'product', product FROM sales_ops
    UNION ALL SELECT 'headcount_ops', 'entity', entity FROM headcount_ops
    UNION ALL SELECT 'headcount_ops', 'cost_center', cost_center FROM headcount_ops
),
known (column_name, value) AS (
    SELECT 'entity', entity FROM dim_entity
    UNION ALL SELECT 'cost_center', cost_center FROM dim_cost_center
    UNION ALL SELECT 'product', product FROM dim_product
    UNION ALL SELECT 'account_code', account_code FROM dim_account
)
SELECT fact_table, column_name, value, count(*) AS row_count
FROM used ANTI JOIN known USING (column_name, value)
GROUP BY ALL

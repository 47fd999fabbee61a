-- Sales rows with their revenue, and each scenario's revenue in cents as the fraction cents / divisor.
sales AS (
    SELECT * REPLACE (coalesce(revenue, round(units::DECIMAL(38, 2) * avg_price, 2), 0) AS revenue) FROM sales_ops
),
sold AS (
    SELECT month_end_date, entity, product, count(*) AS sales_rows, sum(revenue) AS actual_revenue
    FROM sales
    WHERE month_end_date IS NOT NULL AND entity IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
),
year_factors (year, planned, achieved) AS (
    VALUES (2020, 102, 92), (2021, 106, 105), (2022, 112, 110), (2023, 116, 114), (2024, 122, 120)
),
scenario_revenue AS (
    SELECT sold.*, 'ACTUAL' AS scenario, (actual_revenue * 100)::HUGEINT AS cents, 1::HUGEINT AS divisor
    FROM sold
    UNION ALL
    SELECT sold.*, 'BUDGET', greatest((actual_revenue * 100)::HUGEINT * coalesce(planned, 1), 0), coalesce(achieved, 1)
    FROM sold LEFT JOIN year_factors ON year_factors.year = year(month_end_date)
)

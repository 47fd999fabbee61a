-- Every entity in every month and scenario of the years with sales, with the price index in per cent.
entity_years AS (
    SELECT *, unnest((SELECT list(DISTINCT year(month_end_date)) FROM sales_ops WHERE month_end_date IS NOT NULL))
        AS year
    FROM dim_entity
),
entity_months AS (
    SELECT *, unnest(['ACTUAL', 'BUDGET']) AS scenario, last_day(make_date(year, m, 1)) AS month_end_date,
        CASE year WHEN 2021 THEN 102 WHEN 2022 THEN 108 WHEN 2023 THEN 112 WHEN 2024 THEN 115
            ELSE 100 END AS price_index
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM entity_years)
)

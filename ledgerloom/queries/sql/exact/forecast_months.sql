WITH {{ shared/sales }},
monthly AS (
    SELECT entity, product, last_day(month_end_date) AS month_end, sum(actual_revenue) AS revenue FROM sold GROUP BY ALL
),
series AS (
    SELECT entity, product, unnest(range(1, 13)) AS m
    FROM monthly
    WHERE year(month_end) < 2024
    GROUP BY entity, product
    HAVING count(*) >= 24 AND max(year(month_end)) = 2023
)
SELECT s.entity, s.product, last_day(make_date(2024, m, 1)) AS month_end, t.revenue AS actual, p.revenue AS prior_year
FROM series s
LEFT JOIN monthly t ON t.entity = s.entity AND t.product = s.product AND t.month_end = last_day(make_date(2024, m, 1))
LEFT JOIN monthly p ON p.entity = s.entity AND p.product = s.product AND p.month_end = last_day(make_date(2023, m, 1))

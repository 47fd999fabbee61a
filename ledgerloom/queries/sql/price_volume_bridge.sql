WITH {{ shared/sales }},
yearly AS (
    SELECT entity, product, year(month_end_date)::INT AS year, sum(units) AS units, sum(revenue) AS revenue
    FROM sales
    WHERE units IS NOT NULL
    GROUP BY entity, product, year(month_end_date)
),
paired AS (
    SELECT t.*, p.units AS units_py, p.revenue AS revenue_py,
        ((t.units - p.units) * 100)::HUGEINT * (p.revenue * 100)::HUGEINT AS cents, (p.units * 100)::HUGEINT AS divisor
    FROM yearly t JOIN yearly p ON t.entity = p.entity AND t.product = p.product AND t.year = p.year + 1
    WHERE t.units > 0 AND p.units > 0
)
SELECT entity, product, year, units, units_py, revenue, revenue_py,
    {{ shared/rounded }} AS volume_effect,
    revenue - revenue_py - volume_effect AS price_effect
FROM paired

WITH {{ shared/ledger }},
{{ shared/sales }},
posted AS (
    SELECT entity, month_end, sum(booked) AS ledger_revenue
    FROM reported
    WHERE is_actual AND number BETWEEN 4000 AND 4999
    GROUP BY ALL
),
invoiced AS (
    SELECT entity, last_day(month_end_date) AS month_end, sum(revenue) AS sales_revenue FROM sales GROUP BY ALL
),
staffed AS (
    SELECT entity, month_end, sum(mean_heads) AS heads
    FROM (
        SELECT entity, last_day(month_end_date) AS month_end, cost_center, avg(headcount)::DOUBLE AS mean_heads
        FROM headcount_ops
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT entity, month_end, ledger_revenue, sales_revenue, ledger_revenue - sales_revenue AS revenue_gap, heads,
    ledger_revenue / nullif(heads, 0) AS revenue_per_head
FROM posted FULL JOIN invoiced USING (entity, month_end) FULL JOIN staffed USING (entity, month_end)
WHERE entity IS NOT NULL AND month_end IS NOT NULL

WITH fact_pnl AS ({{ decoded/monthly_refresh }}),
senders AS (
    SELECT region, month_end_date AS month_end,
        count(DISTINCT entity) FILTER (scenario = 'ACTUAL') AS actual_entities,
        count(DISTINCT entity) FILTER (scenario = 'BUDGET') AS budget_entities
    FROM fact_pnl LEFT JOIN dim_entity USING (entity)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(actual_entities, 0) AS actual_entities, coalesce(budget_entities, 0) AS budget_entities
FROM ({{ dashboard_refresh }}) m
LEFT JOIN senders s ON s.region IS NOT DISTINCT FROM m.region AND s.month_end = m.month_end

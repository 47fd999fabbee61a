WITH {{ shared/ledger }},
marked AS (
    SELECT *, month_number <= 3 AS is_closed,
        CASE WHEN is_closed THEN 'ACTUAL'
            WHEN bool_or(scenario = 'FORECAST') OVER (PARTITION BY entity, month_number, number // 1000) THEN 'FORECAST'
            ELSE 'BUDGET' END AS counted_scenario
    FROM ledger
    WHERE year = 2025 AND (scenario IN ('ACTUAL', 'BUDGET') OR scenario = 'FORECAST' AND amount IS NOT NULL)
),
by_kpi AS (
    SELECT *, number BETWEEN 4000 AND last_number AS counts, if(counts, coalesce(amount, 0), 0) AS in_kpi
    FROM (SELECT *, unnest(['revenue', 'ebitda']) AS kpi, unnest([4999, 6999]) AS last_number FROM marked)
)
SELECT entity, kpi,
    sum(if(scenario = counted_scenario AND is_closed, in_kpi, 0)) AS booked,
    sum(if(scenario = counted_scenario AND NOT is_closed, in_kpi, 0)) AS to_come,
    count(DISTINCT month_number) FILTER (counts AND counted_scenario = 'FORECAST') AS forecast_months,
    sum(in_kpi) FILTER (scenario = 'BUDGET') AS budget,
    booked + to_come AS outlook, outlook - budget AS variance, variance::DOUBLE / nullif(budget, 0) AS variance_pct
FROM by_kpi
GROUP BY entity, kpi

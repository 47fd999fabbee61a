WITH {{ shared/ledger }},
expected AS (
    SELECT *, unnest(['ACTUAL', 'BUDGET']) AS scenario
    FROM (SELECT entity, unnest((SELECT list(month_end) FROM calendar)) AS month_end_date FROM dim_entity)
)
SELECT entity, year(month_end_date)::INT AS year, scenario, count(DISTINCT month_number)::INT AS months_present,
    12 - months_present AS months_missing, min(month_end_date) FILTER (loaded_at IS NULL) AS first_missing,
    count(loaded_at) AS row_count, count(loaded_at) - count(amount) AS null_amounts, max(loaded_at) AS last_loaded_at,
    TIMESTAMP '2025-05-01 00:00:00' AS refreshed_at
FROM expected LEFT JOIN ledger USING (entity, month_end_date, scenario)
GROUP BY entity, year(month_end_date), scenario

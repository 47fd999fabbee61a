WITH {{ shared/ledger }},
misses AS (
    SELECT year, account_code, {{ shared/actual_and_budget }}, {{ shared/variance }}
    FROM reported
    WHERE entity IS NOT NULL AND account_code IS NOT NULL
    GROUP BY year, account_code, entity, month_end
)
SELECT year, account_code, list(variance_pct ORDER BY variance_pct) AS ordered_misses
FROM misses
WHERE variance_pct IS NOT NULL
GROUP BY year, account_code

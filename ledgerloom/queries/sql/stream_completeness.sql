WITH {{ shared/ledger }}
SELECT entity, month_end_date, min(loaded_at) FILTER (is_actual) AS actual_loaded_at,
    min(loaded_at) FILTER (is_budget) AS budget_loaded_at,
    CASE WHEN NOT bool_or(is_actual) THEN 'no_actual' WHEN NOT bool_or(is_budget) THEN 'no_budget' ELSE 'complete' END
        AS status,
    if(status = 'complete', greatest(actual_loaded_at, budget_loaded_at), NULL) AS complete_at
FROM reported
WHERE month_end_date = month_end AND entity IS NOT NULL
GROUP BY entity, month_end_date

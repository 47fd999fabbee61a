WITH {{ shared/ledger }}
SELECT entity, month_end, sum(if(is_late, 0, booked)) AS ebitda_at_close, sum(if(is_late, booked, 0)) AS late_amount,
    sum(booked) AS ebitda_final, count(*) FILTER (is_late) AS late_rows, max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at >= month_end + INTERVAL 11 DAY AS is_late FROM reported)
WHERE is_actual AND number BETWEEN 4000 AND 6999
GROUP BY ALL

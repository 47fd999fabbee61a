WITH {{ shared/ledger }},
-- In quarters of a cent, both medians are whole numbers.
monthly AS (
    SELECT entity, account_code, month_end, sum(booked) AS amount, (sum(booked) * 400)::DECIMAL(38, 0) AS quarters
    FROM reported
    WHERE is_actual AND entity IS NOT NULL AND account_code IS NOT NULL AND reported.amount IS NOT NULL
    GROUP BY entity, account_code, month_end
),
centred AS (
    SELECT *, median(quarters) OVER series AS middle, count(*) OVER series AS months
    FROM monthly
    WINDOW series AS (PARTITION BY entity, account_code)
),
spread AS (SELECT *, median(abs(quarters - middle)) OVER (PARTITION BY entity, account_code) AS deviation FROM centred)
SELECT entity, account_code, month_end, amount, middle::DOUBLE / 400 AS median, deviation::DOUBLE / 400 AS mad,
    (quarters - middle)::DOUBLE / deviation AS score
FROM spread
WHERE months >= 12 AND deviation > 0 AND abs(quarters - middle) > 10 * deviation

WITH {{ shared/entity_months }},
expenses AS (
    SELECT *, ((coalesce(rent_base, 0)::DECIMAL(28, 2) + coalesce(software_base, 0)) * 100)::HUGEINT AS fixed_cents,
        -greatest(6 * price_index * fixed_cents, 0) * if(scenario = 'ACTUAL', 80, 75) AS cents, 1000000 AS divisor,
        sin(2 * pi() * m / 12) AS season
    FROM entity_months
)
SELECT month_end_date, scenario, entity, 'G&A' AS cost_center, '' AS product, unnest(['7001', '7002']) AS account_code,
    unnest([
        if(scenario = 'ACTUAL', 950 + 90 * season, 1050 + 60 * season)::DECIMAL(28, 2),
        {{ shared/rounded }}
    ]) AS amount
FROM expenses

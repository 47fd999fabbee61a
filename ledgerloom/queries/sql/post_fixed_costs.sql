WITH {{ shared/entity_months }},
bases AS (
    SELECT *, unnest(['6003', '6005']) AS account_code, unnest([rent_base, software_base]) AS base FROM entity_months
)
SELECT month_end_date, scenario, entity, 'G&A' AS cost_center, '' AS product, account_code,
    {{ shared/rounded }} AS amount
FROM (SELECT *, -(base::DECIMAL(28, 2) * 100)::HUGEINT * price_index AS cents, 100 AS divisor FROM bases)
WHERE base IS NOT NULL

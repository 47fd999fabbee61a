-- Like all SQL in this folder, this gives the exact figures that an estimate or a learned model is tested against.
WITH {{ shared/ledger }}
SELECT year, scenario, count(*) AS row_count, count(*) - count(amount) AS null_amounts,
    count(DISTINCT entity) AS entities, count(DISTINCT account_code) AS accounts, count(DISTINCT amount) AS amounts,
    list(amount ORDER BY amount) FILTER (amount IS NOT NULL) AS ordered_amounts
FROM ledger
GROUP BY year, scenario

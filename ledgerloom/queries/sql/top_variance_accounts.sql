WITH {{ shared/ledger }},
compared AS (
    SELECT year, account_code, {{ shared/actual_and_budget }}, {{ shared/variance }}
    FROM reported
    GROUP BY year, account_code
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY abs(variance) DESC, account_code))::INT AS rank,
    account_code, account_name, actual, budget, variance, variance_pct
FROM compared LEFT JOIN dim_account USING (account_code)
WHERE account_code IS NOT NULL AND variance IS NOT NULL
QUALIFY rank <= 10

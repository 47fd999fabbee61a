WITH staffing AS (
    SELECT month_end_date, entity, cost_center,
        (sum(headcount) * 100)::HUGEINT * (sum(avg_monthly_salary) * 100)::HUGEINT AS cents,
        100::HUGEINT * count(headcount) * count(avg_monthly_salary) AS divisor
    FROM headcount_ops JOIN dim_entity USING (entity) JOIN dim_cost_center USING (cost_center)
    WHERE month_end_date IS NOT NULL
    GROUP BY month_end_date, entity, cost_center
),
shares AS (
    SELECT *, unnest(['ACTUAL', 'ACTUAL', 'BUDGET', 'BUDGET']) AS scenario, unnest([100, 100, 101, 101]) AS uplift,
        unnest(['6001', '6002', '6001', '6002']) AS account_code, unnest([100, 14, 100, 14]) AS part
    FROM staffing
    WHERE divisor > 0
)
SELECT month_end_date, scenario, entity, cost_center, '' AS product, account_code,
    {{ shared/rounded }} AS amount
FROM (SELECT * REPLACE (-cents * uplift * uplift * part AS cents, divisor * 1000000 AS divisor) FROM shares)

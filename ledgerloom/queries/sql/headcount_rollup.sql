SELECT month_end_date, entity, cost_center, avg(headcount)::DOUBLE AS heads, avg(avg_monthly_salary)::DOUBLE AS salary
FROM headcount_ops
WHERE month_end_date IS NOT NULL AND entity IS NOT NULL AND cost_center IS NOT NULL
GROUP BY ALL

SELECT *, heads * 1.01 AS budget_heads, salary * 1.01 AS budget_salary FROM ({{ headcount_rollup }})

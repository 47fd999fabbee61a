WITH {{ shared/ledger }}
SELECT month_end, strftime(month_end, '%Y-%m') AS year_month,
    sum(in_revenue) FILTER (is_actual) AS revenue_actual, sum(in_revenue) FILTER (is_budget) AS revenue_budget,
    sum(in_ebitda) FILTER (is_actual) AS ebitda_actual, sum(in_ebitda) FILTER (is_budget) AS ebitda_budget
FROM calendar LEFT JOIN reported USING (month_end)
GROUP BY month_end

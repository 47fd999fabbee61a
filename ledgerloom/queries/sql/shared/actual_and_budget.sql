sum(booked) FILTER (is_actual) AS actual, sum(booked) FILTER (is_budget) AS budget

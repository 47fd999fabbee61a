WITH {{ shared/ledger }}
SELECT entity, kpi_order, kpi, sum(in_kpi) FILTER (is_actual) AS actual, sum(in_kpi) FILTER (is_budget) AS budget,
    {{ shared/variance }}
FROM reported_by_kpi
WHERE month_end_date = '2024-12-31'
GROUP BY entity, kpi_order, kpi

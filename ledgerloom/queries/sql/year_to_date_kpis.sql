WITH {{ shared/ledger }},
totals AS (
    SELECT entity, kpi, year, month_number, is_actual, sum(in_kpi) AS amount
    FROM reported_by_kpi
    WHERE kpi IN ('revenue', 'ebitda')
    GROUP BY entity, kpi, year, month_number, is_actual
),
expected AS (SELECT *, unnest(range(1, 13)) AS m FROM (SELECT DISTINCT entity, kpi, year FROM totals))
SELECT e.entity, last_day(make_date(e.year, m, 1)) AS month_end, e.kpi,
    sum(if(is_actual AND t.year = e.year, amount, 0)) AS actual_ytd,
    sum(if(NOT is_actual AND t.year = e.year, amount, 0)) AS budget_ytd,
    actual_ytd - budget_ytd AS variance_ytd, sum(if(is_actual, amount, 0)) AS actual_ltm
FROM expected e
LEFT JOIN totals t ON t.entity IS NOT DISTINCT FROM e.entity AND t.kpi = e.kpi
    AND (e.year - t.year) * 12 + m - month_number BETWEEN 0 AND 11
GROUP BY e.entity, e.year, m, e.kpi

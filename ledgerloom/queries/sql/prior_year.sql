WITH {{ shared/ledger }},
totals AS (
    SELECT entity, month_end, sum(in_revenue) AS revenue, sum(in_cogs) AS cogs, sum(in_gross_profit) AS gross_profit,
        sum(in_opex) AS opex, sum(in_ebitda) AS ebitda, last_day(month_end + INTERVAL 1 YEAR) AS a_year_on
    FROM reported
    WHERE is_actual
    GROUP BY entity, month_end
)
SELECT coalesce(t.entity, p.entity) AS entity, coalesce(t.month_end, p.a_year_on) AS month_end,
    t.revenue, p.revenue AS revenue_py, t.cogs, p.cogs AS cogs_py, t.gross_profit, p.gross_profit AS gross_profit_py,
    t.opex, p.opex AS opex_py, t.ebitda, p.ebitda AS ebitda_py
FROM totals t FULL JOIN totals p ON t.entity IS NOT DISTINCT FROM p.entity AND t.month_end = p.a_year_on
WHERE coalesce(t.month_end, p.a_year_on) IN (SELECT month_end FROM calendar)

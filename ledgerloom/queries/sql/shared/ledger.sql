-- The ledger with standard scenarios, the rows that reports use, and the calendar of the ledger's years.
ledger AS (
    SELECT * REPLACE (upper(trim(scenario, ' ')) AS scenario),
        year(month_end_date)::INT AS year, 'Q' || quarter(month_end_date) AS quarter,
        month(month_end_date)::INT AS month_number, last_day(month_end_date) AS month_end,
        try_cast(regexp_extract(account_code, '^[\t-\r\x85\pZ]*([0-9]{3,6})[\t-\r\x85\pZ]*$', 1) AS INT) AS number
    FROM fact_pnl
),
reported AS (
    SELECT *, coalesce(amount, 0) AS booked, scenario = 'ACTUAL' AS is_actual, scenario = 'BUDGET' AS is_budget,
        if(number BETWEEN 4000 AND 4999, booked, 0) AS in_revenue,
        if(number BETWEEN 5000 AND 5999, booked, 0) AS in_cogs,
        if(number BETWEEN 6000 AND 6999, booked, 0) AS in_opex,
        in_revenue + in_cogs AS in_gross_profit,
        in_revenue + in_cogs + in_opex AS in_ebitda
    FROM ledger
    WHERE month_end_date IS NOT NULL AND scenario IN ('ACTUAL', 'BUDGET')
),
reported_by_kpi AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS kpi_order,
        unnest(['revenue', 'cogs', 'gross_profit', 'opex', 'ebitda']) AS kpi,
        unnest([in_revenue, in_cogs, in_gross_profit, in_opex, in_ebitda]) AS in_kpi
    FROM reported
),
calendar AS (
    SELECT year, m::INT AS month_number, last_day(make_date(year, m, 1)) AS month_end
    FROM (SELECT year, unnest(range(1, 13)) AS m FROM (SELECT DISTINCT year FROM ledger WHERE year IS NOT NULL))
)

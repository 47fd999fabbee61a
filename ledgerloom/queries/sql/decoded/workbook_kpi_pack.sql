WITH {{ shared/versions }},
grouped AS (
    SELECT *, unnest(['revenue', 'cogs', 'opex', 'ebitda']) AS kpi,
        CASE WHEN account IN ('4001', '4002', '4010') THEN 'revenue'
            WHEN account IN ('5001', '5002', '5003') THEN 'cogs'
            WHEN account IN ('6001', '6002', '6003', '6004', '6005', '6006') THEN 'opex' END AS listed_as
    FROM latest_facts
),
counted AS (SELECT *, listed_as IS NOT NULL AND kpi IN (listed_as, 'ebitda') AS counts FROM grouped)
SELECT entity, month_end_date, kpi,
    sum(if(counts, coalesce(amount, 0), 0)) FILTER (scenario = 'ACTUAL') AS actual,
    sum(if(counts, coalesce(amount, 0), 0)) FILTER (scenario = 'BUDGET') AS budget,
    {{ shared/variance }},
    count(*) FILTER (counts AND amount IS NULL) AS null_cells
FROM counted
GROUP BY entity, month_end_date, kpi

WITH {{ shared/ledger }},
{{ shared/statement_places }},
fixed_lines AS (
    SELECT year, scenario, '' AS account, unnest((SELECT list(captions) FROM captions), recursive := true)
    FROM (SELECT DISTINCT year, scenario FROM reported)
),
lines AS (
    SELECT year, scenario, section * 10 + 2 AS place, account_code AS account,
        '  ' || replace(account_name, pnl_group || ' - ', '') AS line_item,
        {{ shared/month_sums }}
    FROM placed
    WHERE section IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT f.year, f.scenario, place, account, line_item,
        {{ shared/month_sums }}
    FROM fixed_lines f
    LEFT JOIN placed p ON p.year = f.year AND p.scenario = f.scenario AND section BETWEEN first_section AND last_section
    WHERE first_section IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT year, scenario, place, account, line_item FROM fixed_lines WHERE first_section IS NULL
)
SELECT * EXCLUDE (place)
FROM (
    SELECT year, scenario, (row_number() OVER (PARTITION BY year, scenario ORDER BY place, account))::INT AS line_order,
        * EXCLUDE (year, scenario)
    FROM lines
)

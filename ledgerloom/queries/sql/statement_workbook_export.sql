WITH {{ shared/ledger }},
{{ shared/statement_places }},
fixed_lines AS (
    SELECT entity, year, scenario, '' AS account, unnest((SELECT list(captions) FROM captions), recursive := true)
    FROM (SELECT DISTINCT entity, year, scenario FROM reported)
),
lines AS (
    SELECT entity, year, scenario, section * 10 + 2 AS place, account_code AS account,
        '  ' || replace(account_name, pnl_group || ' - ', '') AS line_item,
        {{ shared/month_sums }}
    FROM placed
    WHERE section IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT f.entity, f.year, f.scenario, place, account, line_item,
        {{ shared/month_sums }}
    FROM fixed_lines f
    LEFT JOIN placed p ON p.year = f.year AND p.scenario = f.scenario AND p.entity IS NOT DISTINCT FROM f.entity
        AND section BETWEEN first_section AND last_section
    WHERE first_section IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT entity, year, scenario, place, account, line_item FROM fixed_lines WHERE first_section IS NULL
)
SELECT entity, printf('%s P&L %04d', if(scenario = 'ACTUAL', 'Actual', 'Budget'), year) AS sheet,
    (row_number() OVER (PARTITION BY entity, year, scenario ORDER BY place, account))::INT AS line_order,
    account, line_item, COLUMNS(* EXCLUDE (entity, year, scenario, place, account, line_item))::DOUBLE
FROM lines

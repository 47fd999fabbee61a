-- The booked account numbers that each report line covers. Needs WITH RECURSIVE.
reached (line_code, included) AS (
    SELECT line_code, line_code FROM report_layout
    UNION
    SELECT reached.line_code, unnest(includes) FROM reached JOIN report_layout ON report_layout.line_code = included
),
line_accounts AS (
    SELECT DISTINCT reached.line_code, number
    FROM reached
    JOIN report_layout ON report_layout.line_code = included
    JOIN (SELECT DISTINCT number FROM ledger) ON number BETWEEN account_from AND account_to
)

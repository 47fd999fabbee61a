WITH lines AS (
    SELECT *, list_transform([jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, dec, total], lambda amount:
        coalesce(format(
            if(amount < 0, '({:,})', '{:,}'),
            if(abs(amount) % 2 = 0.5, floor(abs(amount)), round(abs(amount)))::HUGEINT
        ), '')
    ) AS shown
    FROM ({{ pnl_statement }})
)
SELECT year, scenario, line_order,
    CASE WHEN account <> '' THEN 'account' WHEN line_item = '' THEN 'spacer' WHEN jan IS NULL THEN 'section'
        ELSE 'total' END AS row_style,
    account, line_item, shown[1] AS jan, shown[2] AS feb, shown[3] AS mar, shown[4] AS apr, shown[5] AS may,
    shown[6] AS jun, shown[7] AS jul, shown[8] AS aug, shown[9] AS sep, shown[10] AS oct, shown[11] AS nov,
    shown[12] AS dec, shown[13] AS total
FROM lines

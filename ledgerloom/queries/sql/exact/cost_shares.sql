WITH {{ shared/ledger }}
SELECT entity, -sum(in_cogs)::DOUBLE / sum(in_revenue) AS cogs_share,
    -sum(in_opex)::DOUBLE / sum(in_revenue) AS opex_share
FROM reported JOIN dim_entity USING (entity)
WHERE is_actual
GROUP BY entity
HAVING sum(in_revenue) > 0

WITH RECURSIVE {{ shared/ledger }},
memberships (head, member, member_key) AS (
    SELECT entity, entity, entity_key FROM dim_entity
    UNION
    SELECT head, entity, entity_key FROM memberships JOIN dim_entity ON parent_key = member_key
),
sized AS (SELECT *, count(*) OVER (PARTITION BY head) AS members FROM memberships)
SELECT head AS entity, year, scenario, members, sum(in_revenue) AS revenue, sum(in_ebitda) AS ebitda,
    sum(if(head = member, in_ebitda, 0)) AS own_ebitda
FROM sized JOIN reported ON reported.entity = member
GROUP BY head, year, scenario, members

WITH RECURSIVE walks AS (
    SELECT district_id, [district_id] AS chain, parent_id AS next
    FROM districts
    UNION ALL
    SELECT walks.district_id, list_append(chain, next), parent.parent_id
    FROM walks JOIN districts AS parent ON parent.district_id = next
    WHERE NOT list_contains(chain, next)
), ends AS (
    SELECT district_id,
           CASE WHEN next IS NULL THEN 'rooted' WHEN list_contains(chain, next) THEN 'cycle' ELSE 'orphan' END AS status,
           CASE WHEN status != 'cycle' THEN chain END AS finite_chain
    FROM walks
    QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY district_id)
)
SELECT district_id,
       status,
       finite_chain[-1] AS top_id,
       (len(finite_chain) - 1)::INTEGER AS depth,
       finite_chain[2:] AS ancestors
FROM ends

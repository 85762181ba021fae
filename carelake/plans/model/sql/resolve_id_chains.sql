WITH RECURSIVE pointers AS (
    SELECT source_id, arg_max(new_source_id, request_id) AS target
    FROM record_requests
    WHERE request_kind = 'rekey' AND entity = 'patient'
        AND source_id IS NOT NULL AND new_source_id IS NOT NULL
    GROUP BY source_id
),
walks AS (
    SELECT source_id, target, [source_id] AS passed FROM pointers
    UNION ALL
    SELECT w.source_id, p.target, list_append(w.passed, p.source_id)
    FROM walks AS w
    JOIN pointers AS p ON p.source_id = w.target
    WHERE NOT list_contains(w.passed, w.target)
),
ends AS (
    SELECT * FROM walks WHERE target NOT IN (SELECT source_id FROM pointers)
)
SELECT source_id, ends.target AS final_source_id, len(passed) AS hops, passed IS NULL AS loops
FROM pointers
LEFT JOIN ends USING (source_id)

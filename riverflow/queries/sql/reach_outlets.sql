-- uses: reach_segments
WITH RECURSIVE measured AS (
    SELECT reach_id, downstream_id, coalesce(sum(sqrt(dx * dx + dy * dy)), 0) AS length_m
    FROM reaches LEFT JOIN reach_segments USING (reach_id) GROUP BY ALL
),
climb AS (
    SELECT reach_id, if(downstream_id IS NULL, 'outlet', 'broken') AS status, reach_id AS end_reach_id, 0 AS hops,
           length_m
    FROM measured WHERE downstream_id IS NULL OR downstream_id NOT IN (SELECT reach_id FROM reaches)
    UNION ALL
    SELECT m.reach_id, status, end_reach_id, hops + 1, c.length_m + m.length_m
    FROM climb c JOIN measured m ON m.downstream_id = c.reach_id
)
SELECT reach_id, coalesce(status, 'loop') AS path_status, end_reach_id, hops, length_m
FROM reaches LEFT JOIN climb USING (reach_id)

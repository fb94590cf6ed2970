-- The straight segments of each reach. The last vertex makes one of length 0.
WITH points AS (SELECT reach_id, unnest(vertices) AS p, generate_subscripts(vertices, 1) AS i FROM reaches)
SELECT reach_id, p.x AS x1, p.y AS y1, coalesce(lead(p.x) OVER w, p.x) - p.x AS dx,
       coalesce(lead(p.y) OVER w, p.y) - p.y AS dy
FROM points WINDOW w AS (PARTITION BY reach_id ORDER BY i)

-- The edges of every ring of every unit catchment, with the ring's first vertex.
WITH outlines AS (
    SELECT reach_id, piece, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM unit_catchments
),
points AS (SELECT reach_id, piece, ring_no, unnest(ring) AS p, generate_subscripts(ring, 1) AS i FROM outlines)
SELECT reach_id, piece, ring_no, first(p.x) OVER w AS x0, first(p.y) OVER w AS y0,
       p.x AS x1, p.y AS y1, lead(p.x) OVER w AS x2, lead(p.y) OVER w AS y2
FROM points WINDOW w AS (PARTITION BY reach_id, piece, ring_no ORDER BY i)

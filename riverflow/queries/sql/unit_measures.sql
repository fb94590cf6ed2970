-- uses: unit_edges
WITH per_ring AS (
    SELECT reach_id, piece, ring_no, abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) / 2 AS area,
           min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
    FROM unit_edges GROUP BY ALL
)
SELECT reach_id, count(DISTINCT piece) AS n_pieces, sum(if(ring_no = 1, area, -area)) AS area,
       min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM per_ring GROUP BY reach_id

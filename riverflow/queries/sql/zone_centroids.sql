-- uses: zone_edges
WITH per_ring AS (
    SELECT zone_group, zone_name, if(ring_no = 1, 1, -1) * abs(sum(wedge)) AS area,
           x0 + sum(wedge * (x1 + x2 - 2 * x0) / 3) / nullif(sum(wedge), 0) AS cx,
           y0 + sum(wedge * (y1 + y2 - 2 * y0) / 3) / nullif(sum(wedge), 0) AS cy
    FROM (SELECT *, ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS wedge FROM zone_edges)
    GROUP BY zone_group, zone_name, piece, ring_no, x0, y0
)
SELECT zone_group, zone_name, sum(area) AS area_m2, sum(area * cx) / sum(area) AS x, sum(area * cy) / sum(area) AS y
FROM per_ring GROUP BY 1, 2 HAVING sum(area) > 0

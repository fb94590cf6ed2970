-- uses: flow_site_points reach_segments
WITH located AS (SELECT * FROM flow_site_points WHERE site_status = 'ok'),
feet AS (
    SELECT *, CASE WHEN dx = 0 AND dy = 0 THEN 0
                   ELSE least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) END AS t
    FROM located JOIN reach_segments ON x BETWEEN x1 - abs(dx) - 1001 AND x1 + abs(dx) + 1001
),
distances AS (
    SELECT flow_site, reach_id, min(sqrt(pow(x - x1 - t * dx, 2) + pow(y - y1 - t * dy, 2))) AS d FROM feet GROUP BY ALL
),
tied AS (SELECT * FROM distances WHERE d <= 1000 QUALIFY d <= min(d) OVER (PARTITION BY flow_site) + 1e-6)
SELECT flow_site, min(reach_id) AS reach_id, round(arg_min(d, reach_id), 2) AS distance_m
FROM located LEFT JOIN tied USING (flow_site) GROUP BY flow_site

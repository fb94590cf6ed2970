-- uses: zone_edges
WITH hits AS (
    SELECT site_id, s.zone_name AS own, e.zone_name AS mapped
    FROM sites s JOIN zone_edges e ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE isfinite(x) AND isfinite(y) GROUP BY site_id, own, mapped, piece
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
),
chosen AS (
    SELECT site_id, first(mapped ORDER BY mapped IS DISTINCT FROM own, mapped) AS found_zone FROM hits GROUP BY site_id
)
SELECT site_id, zone_name, found_zone,
       CASE WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'no_position'
            WHEN found_zone IS NULL THEN 'outside'
            WHEN zone_name IS NULL THEN 'unlabelled' WHEN zone_name = found_zone THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM sites LEFT JOIN chosen USING (site_id)

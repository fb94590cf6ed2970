-- uses: accepted_consents unit_edges
SELECT DISTINCT site_id AS wap, reach_id
FROM sites JOIN unit_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
WHERE isfinite(x) AND isfinite(y) AND site_id IN (SELECT wap FROM accepted_consents)
GROUP BY site_id, reach_id, piece
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
    OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))

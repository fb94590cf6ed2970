-- uses: site_reach_snap
WITH RECURSIVE climb AS (
    SELECT flow_site, reach_id AS home, reach_id, 0 AS hops FROM site_reach_snap WHERE reach_id IS NOT NULL
    UNION ALL
    SELECT flow_site, home, r.reach_id, hops + 1
    FROM climb c JOIN reaches r ON r.downstream_id = c.reach_id WHERE r.reach_id <> home
)
SELECT flow_site, reach_id, hops FROM climb

-- uses: site_reach_snap upstream_reaches
WITH nested AS (
    SELECT s.flow_site AS above, u.flow_site AS below, hops
    FROM site_reach_snap s JOIN upstream_reaches u USING (reach_id) WHERE hops > 0
),
nearest AS (SELECT * FROM nested QUALIFY row_number() OVER (PARTITION BY above ORDER BY hops, below) = 1)
SELECT flow_site, below AS next_site, hops, (SELECT count(*) FROM nested n WHERE n.below = flow_site) AS n_sites_above
FROM site_reach_snap LEFT JOIN nearest ON above = flow_site WHERE reach_id IS NOT NULL

-- uses: upstream_reaches unit_measures
SELECT flow_site, count(*) AS n_reaches, coalesce(sum(n_pieces), 0)::BIGINT AS n_pieces,
       coalesce(sum(area), 0) AS area_m2,
       min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM upstream_reaches LEFT JOIN unit_measures USING (reach_id) GROUP BY flow_site

-- uses: natural_flow annual_low_flows site_reach_snap reach_accumulation upstream_reaches
WITH RECURSIVE donors AS (
    SELECT flow_site, reach_id AS home, area_m2 AS donor_area, mean_flow, mean_low_natural_flow AS low_flow
    FROM (SELECT DISTINCT flow_site, mean_low_natural_flow FROM annual_low_flows)
    JOIN (SELECT flow_site, avg(n.natural_flow) AS mean_flow FROM natural_flow n GROUP BY 1) USING (flow_site)
    JOIN site_reach_snap USING (flow_site) JOIN reach_accumulation USING (reach_id) WHERE area_m2 > 0
),
drains AS (
    SELECT flow_site, donor_area, home AS reach_id FROM donors
    UNION
    SELECT flow_site, donor_area, downstream_id FROM drains JOIN reaches USING (reach_id)
),
below AS (
    SELECT reach_id, first(flow_site ORDER BY hops, flow_site) AS site
    FROM upstream_reaches JOIN donors USING (flow_site) GROUP BY 1
),
above AS (
    SELECT reach_id, min(flow_site) AS site
    FROM (FROM drains QUALIFY donor_area >= (1 - 1e-9) * max(donor_area) OVER (PARTITION BY reach_id)) GROUP BY 1
)
SELECT reach_id, area_m2, flow_site AS donor,
       CASE WHEN below.site IS NOT NULL THEN 'downstream' WHEN above.site IS NOT NULL THEN 'upstream' END AS donor_side,
       mean_flow * area_m2 / donor_area AS mean_natural_flow, low_flow * area_m2 / donor_area AS mean_low_natural_flow
FROM reach_accumulation LEFT JOIN below USING (reach_id) LEFT JOIN above USING (reach_id)
LEFT JOIN donors ON flow_site = coalesce(below.site, above.site)

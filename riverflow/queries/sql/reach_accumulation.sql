-- uses: unit_measures wap_unit_catchments
WITH RECURSIVE drains AS (
    SELECT reach_id AS below, reach_id FROM reaches
    UNION
    SELECT below, r.reach_id FROM drains d JOIN reaches r ON r.downstream_id = d.reach_id
),
homes AS (SELECT min(reach_id) AS reach_id FROM wap_unit_catchments GROUP BY wap),
waps AS (SELECT reach_id, count(*) AS n FROM homes GROUP BY reach_id)
SELECT below AS reach_id, count(*) AS n_reaches, coalesce(sum(area), 0) AS area_m2,
       coalesce(sum(n), 0)::BIGINT AS n_waps
FROM drains LEFT JOIN unit_measures USING (reach_id) LEFT JOIN waps USING (reach_id) GROUP BY below

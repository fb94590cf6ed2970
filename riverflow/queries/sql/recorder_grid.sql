-- Every recorder on every day that any of them has, with the nearest flows before (t1, v1) and after (t2, v2).
-- uses: recorder_days
WITH known AS (SELECT * FROM recorder_days WHERE in_period),
grid AS (SELECT site_id, unnest((SELECT list(DISTINCT obs_date) FROM known)) AS obs_date FROM recorder_catalogue),
flanked AS (
    SELECT g.site_id, g.obs_date, flow, max(k.obs_date) OVER up AS t1, min(k.obs_date) OVER down AS t2,
           last_value(flow IGNORE NULLS) OVER up AS v1, last_value(flow IGNORE NULLS) OVER down AS v2
    FROM grid g LEFT JOIN known k ON k.site_id = g.site_id AND k.obs_date = g.obs_date
    WINDOW up AS (PARTITION BY g.site_id ORDER BY g.obs_date), down AS (PARTITION BY g.site_id ORDER BY g.obs_date DESC)
)
SELECT site_id, obs_date, coalesce(flow, v1 + (v2 - v1) * (obs_date - t1) / nullif(t2 - t1, 0), v1) AS flow,
       flanked.flow IS NULL AS filled, row_number() OVER (PARTITION BY site_id, t1 ORDER BY obs_date) - 1 AS day_of_gap
FROM flanked

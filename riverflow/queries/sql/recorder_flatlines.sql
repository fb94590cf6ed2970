-- uses: recorder_days
WITH days AS (SELECT site_id, obs_date, round(flow, 9) AS flow FROM recorder_days WHERE in_period),
starts AS (
    SELECT *, (obs_date - 1, flow) IS DISTINCT FROM (lag(obs_date) OVER w, lag(flow) OVER w) AS is_new
    FROM days WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)
),
spells AS (SELECT *, count_if(is_new) OVER (PARTITION BY site_id ORDER BY obs_date) AS spell FROM starts)
SELECT site_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS n_days, flow
FROM spells WHERE flow > 0 GROUP BY site_id, spell, flow HAVING count(*) >= 7

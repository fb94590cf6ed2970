-- uses: natural_flow
SELECT flow_site, last_day(obs_date) AS month_end, count(*)::INT AS n_days,
       sum(usage_rate) * 86400 AS taken_m3, sum(n.natural_flow) * 86400 AS natural_m3,
       CASE WHEN natural_m3 >= 1 THEN taken_m3 / natural_m3 END AS share_taken,
       max(CASE WHEN n.natural_flow > 1e-6 THEN usage_rate / n.natural_flow END) AS peak_share
FROM natural_flow n GROUP BY 1, 2

-- uses: nearby_recorders recorder_gap_fill flow_readings
WITH gaugings AS (
    SELECT site_id AS flow_site, obs_date, avg(reading) AS gauged_flow
    FROM flow_readings WHERE kind = 'manual' GROUP BY ALL
)
SELECT flow_site, recorder, g.obs_date, gauged_flow, flow AS recorder_flow
FROM nearby_recorders JOIN gaugings g USING (flow_site)
JOIN recorder_gap_fill r ON r.site_id = recorder AND r.obs_date = g.obs_date
WHERE gauged_flow > 0 AND flow > 0

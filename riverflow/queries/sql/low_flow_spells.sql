-- uses: annual_low_flows
WITH low AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY flow_site ORDER BY obs_date))::INT AS spell
    FROM natural_flow JOIN (
        SELECT flow_site, max(mean_low_natural_flow) AS threshold FROM annual_low_flows GROUP BY 1
    ) USING (flow_site)
    WHERE threshold - flow > 1e-6
)
SELECT flow_site, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS n_days,
       sum((threshold - flow) * 86400) AS deficit_m3,
       (count(*) FILTER (threshold - natural_flow <= 1e-6))::INT AS days_caused
FROM low GROUP BY flow_site, spell

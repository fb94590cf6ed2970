-- uses: natural_flow upstream_waps consent_days daily_fractions
WITH rates AS (
    SELECT flow_site, day AS obs_date, sum(amount) / 86400 AS consented,
           sum(amount * coalesce(fraction, 1)) / 86400 AS allowed
    FROM consent_days LEFT JOIN daily_fractions USING (consent_id, day) JOIN upstream_waps USING (wap) GROUP BY ALL
)
SELECT flow_site, obs_date, n.natural_flow, coalesce(consented, 0) AS consented_rate,
       coalesce(allowed, 0) AS allowed_rate, greatest(greatest(n.natural_flow, 0) - allowed_rate, 0) AS residual_flow,
       greatest(allowed_rate - greatest(n.natural_flow, 0), 0) AS shortfall
FROM natural_flow n LEFT JOIN rates USING (flow_site, obs_date)

-- uses: daily_take_curves upstream_waps
SELECT flow_site, obs_date, sum(usage_rate) AS usage_rate
FROM daily_take_curves JOIN upstream_waps USING (wap) WHERE zero_filled GROUP BY flow_site, obs_date

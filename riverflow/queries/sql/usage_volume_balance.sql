-- uses: wap_daily_rate usage_estimates
SELECT d.wap, year(obs_date + INTERVAL 6 MONTH)::INT AS water_year, sum(d.usage_rate) * 86400 AS daily_m3,
       coalesce(sum(e.usage_rate), 0) * 86400 AS monthly_m3,
       coalesce(sum(d.usage_rate) FILTER (e.wap IS NULL), 0) * 86400 AS bridged_m3,
       (count(DISTINCT last_day(obs_date)) FILTER (e.wap IS NULL))::INT AS bridged_months
FROM wap_daily_rate d LEFT JOIN usage_estimates e ON e.wap = d.wap AND month_end = last_day(obs_date)
GROUP BY 1, 2

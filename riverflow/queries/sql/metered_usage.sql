-- uses: restricted_allocation meter_days
WITH metered AS (
    SELECT wap, last_day(obs_date) AS month_end, sum(volume) AS volume, count(*) AS n FROM meter_days GROUP BY ALL
)
SELECT wap, water_use, month_end, restr_allo,
       volume * allocation / sum(allocation) OVER (PARTITION BY wap, month_end) AS used_volume,
       coalesce(n, 0)::INT AS n_days
FROM restricted_allocation LEFT JOIN metered USING (wap, month_end)

WITH named AS (
    SELECT *, isfinite(lon) AND isfinite(lat) AS located
    FROM met_observations JOIN (
        VALUES ('mean_min_temp', 't_min'), ('mean_max_temp', 't_max'), ('mean_radiation', 'r_s'),
               ('total_sunshine', 'n_sun'),
               ('mean_vapour_pressure', 'e_a'), ('mean_humidity', 'rh_mean'), ('mean_wind_speed', 'u_z')
    ) AS labels(observed_property, variable) USING (observed_property)
)
SELECT station_id, variable, last_day(result_time) AS month_end,
       first(reading ORDER BY result_time, reading) FILTER (isfinite(reading))
           * if(variable = 'e_a', 0.1, 1) AS reading,
       first(lon ORDER BY result_time, lon, lat) FILTER (located) AS lon,
       first(lat ORDER BY result_time, lon, lat) FILTER (located) AS lat
FROM named GROUP BY 1, 2, 3

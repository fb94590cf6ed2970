-- uses: met_monthly
WITH homes AS (
    SELECT station_id, lon, lat FROM met_monthly WHERE lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY month_end, lon, lat) = 1
),
wide AS (
    SELECT station_id, month_end, h.lon, h.lat,
           max(reading) FILTER (variable = 't_min') AS t_min, max(reading) FILTER (variable = 't_max') AS t_max,
           max(reading) FILTER (variable = 'r_s') AS r_s, max(reading) FILTER (variable = 'n_sun') AS n_sun,
           max(reading) FILTER (variable = 'e_a') AS e_a, max(reading) FILTER (variable = 'rh_mean') AS rh_mean,
           max(reading) FILTER (variable = 'u_z') AS u_z
    FROM met_monthly LEFT JOIN homes h USING (station_id) GROUP BY 1, 2, 3, 4
)
SELECT * FROM wide WHERE t_min IS NOT NULL AND t_max IS NOT NULL

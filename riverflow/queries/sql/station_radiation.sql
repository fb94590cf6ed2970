-- uses: met_variables
WITH basics AS (
    SELECT *, radians(lat) AS phi,
           2 * pi() / 365 * dayofyear(make_date(year(month_end), month(month_end), 15)) AS season,
           0.6108 * exp(17.27 * t_min / (t_min + 237.3)) AS e_min,
           0.6108 * exp(17.27 * t_max / (t_max + 237.3)) AS e_max
    FROM met_variables WHERE lon IS NOT NULL
),
tilted AS (SELECT *, 0.409 * sin(season - 1.39) AS delta FROM basics),
sunsets AS (
    SELECT *, CASE WHEN abs(tan(phi) * tan(delta)) <= 1 THEN acos(-tan(phi) * tan(delta)) END AS omega FROM tilted
),
above AS (
    SELECT *, 24 * 60 / pi() * 0.082 * (1 + 0.033 * cos(season))
              * (omega * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(omega)) AS r_a
    FROM sunsets
),
ground AS (
    SELECT *, coalesce(e_a, (e_min + e_max) / 2 * rh_mean / 100, e_min) AS vapour,
           CASE WHEN r_s IS NOT NULL THEN r_s
                WHEN n_sun IS NOT NULL THEN (0.25 + 0.5 * n_sun / day(month_end) / nullif(24 * omega / pi(), 0)) * r_a
                WHEN t_max >= t_min THEN 0.16 * sqrt(t_max - t_min) * r_a END AS solar
    FROM above
)
SELECT station_id, month_end, lon, lat, (t_min + t_max) / 2 AS t_mean, (e_min + e_max) / 2 AS e_s, vapour AS e_a,
       coalesce(u_z, 2) AS u_2, solar AS r_s,
       CASE WHEN vapour >= 0 AND r_a <> 0 THEN 0.77 * solar - 4.903e-9
            * (pow(t_max + 273.16, 4) + pow(t_min + 273.16, 4)) / 2
            * (0.34 - 0.14 * sqrt(vapour)) * (1.35 * least(solar / (0.76 * r_a), 1) - 0.35) END AS r_n
FROM ground

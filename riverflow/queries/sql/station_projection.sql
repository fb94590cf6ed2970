-- Krueger's series, with the eccentricity, rectifying radius and first four coefficients of GRS80.
WITH places AS (SELECT DISTINCT station_id, lon, lat FROM met_observations WHERE isfinite(lon) AND isfinite(lat)),
conformal AS (
    SELECT *, radians(lon - 173) AS turn,
           atan(sinh(asinh(tan(radians(lat))) - 0.0818191910428158
               * atanh(0.0818191910428158 * sin(radians(lat))))) AS chi
    FROM places
),
spherical AS (
    SELECT *, atan2(sin(chi), cos(chi) * cos(turn)) AS xi, atanh(cos(chi) * sin(turn)) AS eta,
           unnest([2, 4, 6, 8]) AS k,
           unnest([8.377318247286e-4, 7.608527848e-7, 1.19764552e-9, 2.42917e-12]) AS alpha
    FROM conformal
)
SELECT station_id, lon, lat,
       1600000 + 0.9996e0 * 6367449.145771047 * (eta + sum(alpha * cos(k * xi) * sinh(k * eta))) AS x,
       10000000 + 0.9996e0 * 6367449.145771047 * (xi + sum(alpha * sin(k * xi) * cosh(k * eta))) AS y
FROM spherical GROUP BY station_id, lon, lat, xi, eta

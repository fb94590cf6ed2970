-- uses: station_eto
WITH compared AS (
    SELECT station_id, month_end, year(month_end + INTERVAL 6 MONTH)::INT AS water_year, eto_mm,
           avg(eto_mm) OVER (PARTITION BY station_id, month(month_end)) AS normal_mm
    FROM station_eto
)
SELECT *, CASE WHEN normal_mm > 0 THEN eto_mm / normal_mm END AS share_of_normal,
       sum(eto_mm) OVER w AS to_date_mm, sum(normal_mm) OVER w AS normal_to_date_mm
FROM compared WINDOW w AS (PARTITION BY station_id, water_year ORDER BY month_end)

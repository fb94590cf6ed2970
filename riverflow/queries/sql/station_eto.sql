-- uses: station_radiation
WITH terms AS (
    SELECT s.*, coalesce(0.07 * (n.t_mean - p.t_mean), 0.14 * (s.t_mean - p.t_mean), 0) AS soil,
           4098 * 0.6108 * exp(17.27 * s.t_mean / (s.t_mean + 237.3)) / pow(s.t_mean + 237.3, 2) AS slope,
           0.000665 * 101.3 * pow((293 - 0.0065 * 500) / 293, 5.26) AS psychro
    FROM station_radiation s
    LEFT JOIN station_radiation p ON p.station_id = s.station_id AND last_day(p.month_end + 1) = s.month_end
    LEFT JOIN station_radiation n ON n.station_id = s.station_id AND last_day(s.month_end + 1) = n.month_end
),
computed AS (
    SELECT station_id, month_end, lon, lat,
           day(month_end) * (0.408 * slope * (r_n - soil) + psychro * 900 / (t_mean + 273) * u_2 * (e_s - e_a))
               / (slope + psychro * (1 + 0.34 * u_2)) AS total
    FROM terms WHERE r_n IS NOT NULL
),
all_months AS (
    SELECT station_id, lon, lat,
           last_day(unnest(generate_series(date_trunc('month', min(month_end)), max(month_end),
               INTERVAL 1 MONTH))) AS month_end
    FROM computed GROUP BY 1, 2, 3
),
bridged AS (
    SELECT m.*, a.month_end < b.month_end AS filled,
           a.total + (b.total - a.total) * (m.month_end - a.month_end)
               / greatest(b.month_end - a.month_end, 1) AS eto_mm
    FROM all_months m
    ASOF JOIN computed a ON a.station_id = m.station_id AND m.month_end >= a.month_end
    ASOF JOIN computed b ON b.station_id = m.station_id AND m.month_end <= b.month_end
)
SELECT station_id, month_end, lon, lat, eto_mm / day(month_end) AS eto_mm_day, eto_mm, filled FROM bridged

-- Daily rates of the upstream points, with missing months bridged and, if zero_filled, counted as 0.
-- uses: usage_estimates upstream_waps
WITH estimated AS (SELECT * FROM usage_estimates WHERE wap IN (SELECT wap FROM upstream_waps)),
all_months AS (
    SELECT wap,
           last_day(unnest(generate_series(date_trunc('month', min(month_end)), max(month_end),
               INTERVAL 1 MONTH))) AS month_end
    FROM estimated GROUP BY wap
),
monthly AS (
    SELECT false AS zero_filled, wap, month_end, usage_rate AS y FROM estimated
    UNION ALL
    SELECT true, wap, month_end, coalesce(usage_rate, 0) FROM all_months LEFT JOIN estimated USING (wap, month_end)
),
knots AS (
    SELECT zero_filled, wap, make_date(year(month_end), month(month_end), if(day(month_end) = 28, 14, 15)) AS t, y
    FROM monthly
    UNION ALL
    SELECT zero_filled, wap, date_trunc('month', min(month_end))::DATE, arg_min(y, month_end) FROM monthly GROUP BY 1, 2
    UNION ALL
    SELECT zero_filled, wap, max(month_end), arg_max(y, month_end) FROM monthly GROUP BY 1, 2
),
secants AS (
    SELECT *, t - lag(t) OVER w AS a, lead(t) OVER w - t AS b,
           (y - lag(y) OVER w) / (t - lag(t) OVER w) AS m, (lead(y) OVER w - y) / (lead(t) OVER w - t) AS n
    FROM knots WINDOW w AS (PARTITION BY zero_filled, wap ORDER BY t)
),
sloped AS (
    SELECT *, CASE WHEN m * n > 0 THEN 3 * (a + b) / ((a + 2 * b) / m + (2 * a + b) / n) ELSE 0 END AS d FROM secants
),
segments AS (
    SELECT *, lead(y) OVER w AS y2, lead(d) OVER w AS d2
    FROM sloped WINDOW w AS (PARTITION BY zero_filled, wap ORDER BY t)
),
days AS (SELECT *, k / b AS s FROM (SELECT *, unnest(range(coalesce(b, 1))) AS k FROM segments))
SELECT zero_filled, wap, t + k::INT AS obs_date,
       coalesce((2 * s ^ 3 - 3 * s ^ 2 + 1) * y + (s ^ 3 - 2 * s ^ 2 + s) * b * d
                + (3 * s ^ 2 - 2 * s ^ 3) * y2 + (s ^ 3 - s ^ 2) * b * d2, y) AS usage_rate
FROM days

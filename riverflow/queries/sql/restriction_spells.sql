-- uses: daily_fractions
WITH numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY consent_id ORDER BY day))::INT AS spell
    FROM daily_fractions WHERE fraction < 1
)
SELECT consent_id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS n_days,
       (count(*) FILTER (fraction = 0))::INT AS days_stopped, avg(fraction) AS mean_fraction
FROM numbered GROUP BY consent_id, spell

-- uses: recorder_days
WITH grid AS (
    SELECT site_id,
           unnest(generate_series(TIMESTAMP '2007-07-31', TIMESTAMP '2018-06-30', INTERVAL 1 DAY))::DATE AS obs_date
    FROM recorder_catalogue
),
absent AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY site_id ORDER BY obs_date))::INT AS gap
    FROM grid ANTI JOIN recorder_days USING (site_id, obs_date)
),
gaps AS (
    SELECT site_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS n_days
    FROM absent GROUP BY site_id, gap
)
SELECT *, CASE WHEN first_date = DATE '2007-07-31' THEN if(last_date = DATE '2018-06-30', 'whole', 'leading')
               ELSE if(last_date = DATE '2018-06-30', 'trailing', 'interior') END AS gap_kind
FROM gaps

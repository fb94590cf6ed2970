-- uses: natural_flow
WITH months AS (
    SELECT flow_site, measure, year(obs_date) AS y, month(obs_date) AS m,
           avg(if(measure = 'flow', n.flow, n.natural_flow)) AS mean
    FROM natural_flow n, (VALUES ('flow'), ('natural_flow')) AS measures(measure) GROUP BY ALL
),
pairs AS (
    SELECT flow_site, measure, if(abs(b.mean - a.mean) > 0.000001, b.mean - a.mean, 0) AS change, b.y - a.y AS n_years
    FROM months a JOIN months b USING (flow_site, measure, m) WHERE a.y < b.y
)
SELECT flow_site, measure, count(*) AS n_pairs, count(*) FILTER (change > 0) AS n_rising,
       count(*) FILTER (change < 0) AS n_falling, avg(sign(change)) AS tau, median(change / n_years) AS slope
FROM pairs GROUP BY ALL

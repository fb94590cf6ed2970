-- uses: natural_flow site_nesting
WITH monthly AS (
    SELECT flow_site, last_day(obs_date) AS month_end, avg(n.natural_flow) AS outflow FROM natural_flow n GROUP BY 1, 2
),
feeders AS (
    SELECT next_site AS flow_site, reach_id, month_end, avg(outflow) AS feed
    FROM monthly JOIN site_nesting USING (flow_site) JOIN site_reach_snap USING (flow_site) GROUP BY 1, 2, 3
)
SELECT flow_site, month_end, count(*) AS n_feeders, sum(feed) AS inflow, outflow, outflow - sum(feed) AS gain
FROM monthly JOIN feeders USING (flow_site, month_end) GROUP BY flow_site, month_end, outflow

-- uses: flow_readings
SELECT * FROM flow_readings
WHERE site_id IN (SELECT site FROM site_list) AND obs_date BETWEEN DATE '2007-07-31' AND DATE '2018-06-30'

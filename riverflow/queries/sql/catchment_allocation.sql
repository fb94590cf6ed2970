-- uses: restricted_allocation upstream_waps
SELECT flow_site, year(month_end + INTERVAL 6 MONTH)::INT AS water_year, water_use, count(DISTINCT wap) AS n_waps,
       sum(allocation) AS allocation, sum(restr_allo) AS restr_allo
FROM restricted_allocation JOIN upstream_waps USING (wap) GROUP BY 1, 2, 3

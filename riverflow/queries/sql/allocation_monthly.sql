-- uses: consent_days
SELECT wap, water_use, last_day(day) AS month_end, sum(amount) AS allocation, count(DISTINCT consent_id) AS n_consents
FROM consent_days GROUP BY ALL

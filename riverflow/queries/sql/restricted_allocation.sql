-- uses: consent_days daily_fractions
SELECT wap, water_use, last_day(day) AS month_end, sum(amount) AS allocation,
       sum(amount * coalesce(fraction, 1)) AS restr_allo
FROM consent_days LEFT JOIN daily_fractions USING (consent_id, day) GROUP BY ALL

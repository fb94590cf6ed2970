-- uses: accepted_consents
SELECT DISTINCT consent_id, wap, consent_status, water_use, from_date, to_date,
       CASE WHEN isfinite(annual_volume) THEN annual_volume END AS annual_volume
FROM accepted_consents
WHERE from_date IS NOT NULL AND greatest(from_date, DATE '2007-07-31') <= least(to_date, DATE '2018-06-30')

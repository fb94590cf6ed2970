-- uses: consents_in_force
WITH days AS (
    SELECT d::DATE AS day, year(d + INTERVAL 6 MONTH) AS closing
    FROM generate_series(TIMESTAMP '2007-07-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) AS calendar(d)
)
SELECT consent_id, wap, water_use, day,
       annual_volume / (make_date(closing, 7, 1) - make_date(closing - 1, 7, 1)) AS amount
FROM consents_in_force JOIN days ON day BETWEEN from_date AND coalesce(to_date, DATE '9999-12-31')
WHERE annual_volume > 0

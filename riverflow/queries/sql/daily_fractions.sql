SELECT consent_id, restr_date AS day, min(allowed_fraction) AS fraction
FROM restrictions WHERE allowed_fraction BETWEEN 0 AND 1 GROUP BY ALL

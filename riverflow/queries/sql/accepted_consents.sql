SELECT * FROM consents
WHERE consent_status IN (
    'Issued - Active', 'Terminated - Surrendered', 'Terminated - Expired', 'Terminated - Replaced',
    'Terminated - Cancelled'
)

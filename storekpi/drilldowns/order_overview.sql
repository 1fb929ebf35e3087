SELECT external_id, merchant_id, day AS local_day, prep AS prep_seconds, at_fault
FROM ($platform_rows)

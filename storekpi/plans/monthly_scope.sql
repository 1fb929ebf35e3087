-- The periods and store pools that the monthly KPIs are computed over.
periods(label, from_date, until_date) AS ($monthly_periods),
pools AS (SELECT * REPLACE (alias AS store_name) FROM ($named_stores))

-- The periods and store pools that the weekly KPIs are computed over.
periods(label, from_date, until_date) AS ($weekly_periods),
pools AS ($named_stores)

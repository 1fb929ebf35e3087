SELECT merchant_id, avg(availability) AS avg_availability, avg(adjusted) AS avg_adjusted
FROM ($availability_rows)
GROUP BY ALL

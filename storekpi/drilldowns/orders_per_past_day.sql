SELECT * FROM ($orders_per_day) WHERE local_day < timezone('UTC', now())::DATE

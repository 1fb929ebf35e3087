SELECT * FROM ($completed_orders) WHERE kitchen_preparation_duration BETWEEN 21 AND 3600

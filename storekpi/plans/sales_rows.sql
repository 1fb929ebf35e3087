-- Sales orders with their local time and the till's serving time.
SELECT *,
       reference_external_id AS code,
       timezone('Asia/Jakarta', ordered_at) AS local_at,
       date_diff('second', date_trunc('second', accepted_at), date_trunc('second', ready_at))
           AS till
FROM salesorders

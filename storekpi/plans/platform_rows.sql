-- Platform orders with their local day and month, and whether the store is at fault.
SELECT *,
       kitchen_preparation_duration AS prep,
       timezone('Asia/Jakarta', ordered_at)::DATE AS day,
       date_trunc('month', timezone('Asia/Jakarta', ordered_at))::DATE AS month_start,
       (status = 'cancelled' AND cancel_proposer = 'merchant' AND cancel_reason IN (
           'merchant_already_closed', 'driver_cant_found_merchant', 'merchant_busy',
           'customer_waited_too_long')) IS TRUE AS at_fault
FROM platform_orders

SELECT *,
       channel_id = 1 AND EXISTS (
           -- The customer-side cancellations that are excused; a null matches any value.
           FROM (VALUES ('buyer', 'customer_wants_to_cancel_order'),
                        ('system', 'payment_failed'),
                        ('system', 'customer_wants_to_cancel_order')) excuse(proposer, reason)
           WHERE ifnull(cancel_proposer, proposer) = proposer
             AND ifnull(cancel_reason, reason) = reason
       ) AS excused
FROM ($merchant_orders)
WHERE status = 'cancelled'

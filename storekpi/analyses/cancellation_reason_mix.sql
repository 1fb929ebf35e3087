SELECT month_start, channel_id, cancel_proposer, cancel_reason,
       count(*) AS cancel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, channel_id) AS cancel_share,
       at_fault AS is_counted
FROM ($merchant_orders)
WHERE status = 'cancelled' AND ordered_at IS NOT NULL AND has_channel
GROUP BY month_start, channel_id, cancel_proposer, cancel_reason, at_fault

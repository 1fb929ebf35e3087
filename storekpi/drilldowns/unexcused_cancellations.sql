SELECT external_id, merchant_id, ordered_at, channel_id, cancel_proposer, cancel_reason
FROM ($cancelled_orders)
WHERE has_channel AND NOT excused

SELECT external_id, merchant_id, ordered_at, cancel_reason FROM ($platform_rows) WHERE at_fault

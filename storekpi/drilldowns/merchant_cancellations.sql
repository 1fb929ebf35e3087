SELECT merchant_id, count(*) AS cancellations FROM ($store_fault_cancellations) GROUP BY ALL

SELECT * EXCLUDE (exception_type, is_exception)
         RENAME (unique_key AS rebate_payout_id, net_amount AS rebate_amount)
FROM int_rebates
WHERE NOT is_exception

SELECT claim.*, count(*) AS times_seen, max(loaded_at) AS last_loaded_at
FROM int_rebates AS claim
JOIN source_rebates AS loaded
    ON loaded.transaction_id IS NOT DISTINCT FROM claim.transaction_id
    AND loaded.partner_id::VARCHAR IS NOT DISTINCT FROM claim.partner_id
    AND loaded.memo IS NOT DISTINCT FROM claim.memo
    AND round(loaded.net_amount, 2) IS NOT DISTINCT FROM claim.net_amount
GROUP BY ALL

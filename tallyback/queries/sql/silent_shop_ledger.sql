SELECT affiliate_name, state, program_tier, partner_name, total_transactions,
       exception_count AS flagged_transactions
FROM mart_affiliate_summary
WHERE is_silent_shop
ORDER BY exception_count DESC, affiliate_id

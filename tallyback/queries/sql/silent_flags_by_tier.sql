SELECT program_tier, sum(flagged_transactions)::BIGINT AS flagged_transactions
FROM silent_shop_ledger
WHERE program_tier IS NOT NULL
GROUP BY program_tier
ORDER BY 2 DESC, program_tier

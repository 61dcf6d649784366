SELECT state, count(*) AS shop_count
FROM silent_shop_ledger
WHERE state IS NOT NULL
GROUP BY state
ORDER BY shop_count DESC, state

SELECT transaction_id, partner_id, memo, count(*) AS row_count
FROM stg_transactions
GROUP BY ALL
HAVING row_count > 1

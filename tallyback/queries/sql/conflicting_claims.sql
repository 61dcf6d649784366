SELECT transaction_id, partner_id, memo, net_amount, affiliate_id,
       count(*) AS row_count,
       max(transaction_date) AS last_date,
       count(*) OVER (PARTITION BY transaction_id, partner_id, memo, net_amount) AS shop_count,
       bool_or(is_kept) AS is_credited
FROM ranked_transactions
WHERE transaction_id IS NOT NULL AND affiliate_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
QUALIFY shop_count > 1

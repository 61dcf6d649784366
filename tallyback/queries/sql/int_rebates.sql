SELECT md5(concat(transaction_id, '-', partner_id, '-', memo)) AS unique_key,
       transaction_id, affiliate_id, partner_id, transaction_date,
       year(transaction_date)::INTEGER AS transaction_year,
       month(transaction_date)::INTEGER AS transaction_month,
       memo, net_amount, exception_type, exception_type IS NOT NULL AS is_exception
FROM ranked_transactions
WHERE is_kept

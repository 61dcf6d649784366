SELECT *,
       CASE WHEN net_amount IS NULL THEN 'null_amount'
            WHEN net_amount <= 0 THEN if(net_amount < 0, 'negative_amount', 'zero_amount')
            WHEN memo IS NULL THEN 'null_memo'
            WHEN partner_id IS NULL THEN 'null_partner' END AS exception_type,
       1 = row_number() OVER (
           PARTITION BY transaction_id, partner_id, memo, net_amount
           ORDER BY transaction_date DESC NULLS LAST, affiliate_id NULLS LAST) AS is_kept
FROM stg_transactions

SELECT unified_parent_id, rebate_month,
       count(*) AS active_shops,
       (SELECT count(shop.affiliate_id) FROM standardize_affiliate AS shop
        WHERE coalesce(shop.unified_parent_id, shop.affiliate_id) = summary.unified_parent_id)
           AS roster_shops,
       sum(transaction_count)::BIGINT AS transaction_count,
       sum(total_rebate_amount) AS total_rebate_amount,
       first(affiliate_id ORDER BY total_rebate_amount DESC, affiliate_id) AS top_affiliate_id
FROM affiliate_monthly_summary AS summary
GROUP BY unified_parent_id, rebate_month

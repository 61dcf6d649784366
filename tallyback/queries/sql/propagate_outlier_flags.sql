SELECT transaction_id, affiliate_id, partner_id, rebate_month, memo, net_amount,
       q1 IS NOT NULL AS is_volume_outlier,
       bad_data_flag OR q1 IS NOT NULL AS bad_data_flag
FROM standardize_rebate LEFT JOIN volume_outliers USING (affiliate_id, rebate_month)

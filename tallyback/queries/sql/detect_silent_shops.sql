SELECT affiliate_id, latest AS rebate_month,
       'affiliate_' || sha256(concat_ws('|', affiliate_id, latest))[:16] AS row_id,
       'affiliate' AS source, 'silent_shop' AS error_type, 'LOW' AS severity,
       'affiliate_id' AS field, @run_time() AS detected_at, 'open' AS status
FROM missing_recent_activity JOIN latest_rebate_month ON latest IS NOT NULL

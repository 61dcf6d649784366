SELECT 'partner_null_keys' AS metric, count(*) AS value FROM cleaned_partners WHERE partner_id IS NULL
UNION ALL
SELECT 'affiliate_null_keys', count(*) FROM cleaned_affiliates WHERE affiliate_id IS NULL
UNION ALL
SELECT 'partner_duplicates_removed', count(*) - (SELECT count(*) FROM silver_partner)
FROM bronze_partners
UNION ALL
SELECT 'affiliate_duplicates_removed', count(*) - (SELECT count(*) FROM silver_affiliate)
FROM bronze_affiliates
UNION ALL
SELECT 'rebate_duplicates_removed', count(*) - (SELECT count(*) FROM silver_rebate)
FROM bronze_rebates
UNION ALL
SELECT 'rebate_flagged_rows', count(*) FROM flagged_lines WHERE bad_data_flag
UNION ALL
SELECT 'flagged_after_outliers', count(*) FROM propagate_outlier_flags WHERE bad_data_flag
UNION ALL
SELECT 'volume_outliers', count(*) FROM volume_outliers
UNION ALL
SELECT 'silent_shops', count(*) FROM detect_silent_shops
UNION ALL
SELECT 'unmapped_tier_rows', count(*) FROM rated_lines WHERE program_tier NOT BETWEEN 1 AND 5

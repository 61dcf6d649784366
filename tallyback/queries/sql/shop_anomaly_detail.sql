WITH shops AS (
    SELECT affiliate_id FROM standardize_affiliate UNION SELECT affiliate_id FROM standardize_rebate
),
detail AS (
    SELECT shops.affiliate_id,
           coalesce(roster.affiliate_name, 'Unknown') AS affiliate_name,
           roster.affiliate_id IS NOT NULL AS on_roster,
           (SELECT count(*) FROM standardize_rebate AS line
            WHERE line.affiliate_id = shops.affiliate_id AND bad_data_flag) AS flagged_lines,
           (SELECT count(*) FROM volume_outliers AS outlier
            WHERE outlier.affiliate_id = shops.affiliate_id) AS outlier_months,
           (SELECT max(rebate_month) FROM volume_outliers AS outlier
            WHERE outlier.affiliate_id = shops.affiliate_id) AS last_outlier_month,
           activity_status, decline_pct
    FROM shops
    LEFT JOIN standardize_affiliate AS roster USING (affiliate_id)
    LEFT JOIN missing_recent_activity USING (affiliate_id)
    LEFT JOIN decline_flags USING (affiliate_id)
    WHERE shops.affiliate_id IS NOT NULL
)
SELECT * FROM detail
WHERE NOT on_roster OR flagged_lines > 0 OR outlier_months > 0
    OR activity_status IS NOT NULL OR decline_pct IS NOT NULL

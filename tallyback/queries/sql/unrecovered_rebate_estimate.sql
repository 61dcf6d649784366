WITH active AS (
    SELECT program_tier, state, total_rebate_amount::DOUBLE AS amount
    FROM affiliate_monthly_summary
    JOIN latest_rebate_month ON rebate_month = latest
    JOIN standardize_affiliate USING (affiliate_id)
),
compared AS (
    SELECT affiliate_id, activity_status, count(amount) AS peers, median(amount) AS middle
    FROM missing_recent_activity
    JOIN standardize_affiliate AS shop USING (affiliate_id)
    LEFT JOIN active ON active.program_tier IS NOT DISTINCT FROM shop.program_tier
        AND lower(active.state) IS NOT DISTINCT FROM lower(shop.state)
    GROUP BY affiliate_id, activity_status
)
SELECT affiliate_id, activity_status,
       CASE WHEN peers >= 4 THEN 'tier_state' ELSE 'network' END AS peer_basis,
       CASE WHEN peers >= 4 THEN peers ELSE (SELECT count(*) FROM active) END AS peer_count,
       CASE WHEN peers >= 4 THEN middle ELSE (SELECT median(amount) FROM active) END
           AS estimated_monthly_rebate
FROM compared

WITH alerts AS (
    SELECT affiliate_id, 'decline' AS alert_type FROM decline_flags
    UNION ALL
    SELECT affiliate_id, 'dormant' FROM missing_recent_activity WHERE activity_status = 'Dormant'
),
complete AS (
    SELECT partner_id FROM partner_feed_health JOIN latest_rebate_month ON rebate_month = latest
    WHERE is_complete_feed
),
history AS (
    SELECT affiliate_id, partner_id, count(*) AS lines,
           partner_id NOT IN (SELECT partner_id FROM complete) AS impaired
    FROM standardize_rebate JOIN latest_rebate_month ON rebate_month < latest
    WHERE partner_id IS NOT NULL
    GROUP BY affiliate_id, partner_id
)
SELECT affiliate_id, alert_type,
       coalesce(sum(lines), 0)::BIGINT AS history_lines,
       coalesce(sum(lines) FILTER (impaired), 0)::BIGINT AS impaired_lines,
       impaired_lines / nullif(history_lines, 0) AS impaired_share,
       first(partner_id ORDER BY lines DESC, partner_id) AS main_partner_id,
       2 * impaired_lines > history_lines AS feed_suspected
FROM alerts LEFT JOIN history USING (affiliate_id)
GROUP BY affiliate_id, alert_type

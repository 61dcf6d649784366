WITH stored(report_name, row_count, control_total) AS (
    SELECT 'executive_kpis', count(*), sum(total_payouts) FROM executive_kpis
    UNION ALL SELECT 'monthly_payout_trend', count(*), sum(monthly_rebate) FROM monthly_payout_trend
    UNION ALL SELECT 'top_partners', count(*), sum(total_payout) FROM top_partners
    UNION ALL SELECT 'tier_distribution', count(*), sum(site_count)::BIGINT FROM tier_distribution
    UNION ALL
    SELECT 'silent_shop_ledger', count(*), sum(flagged_transactions)::BIGINT FROM silent_shop_ledger
    UNION ALL
    SELECT 'silent_shops_by_state', count(*), sum(shop_count)::BIGINT FROM silent_shops_by_state
    UNION ALL
    SELECT 'silent_flags_by_tier', count(*), sum(flagged_transactions)::BIGINT
    FROM silent_flags_by_tier
)
SELECT * REPLACE (coalesce(control_total, 0)::DECIMAL(28, 2) AS control_total) FROM stored

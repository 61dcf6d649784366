SELECT alert.affiliate_id, alert.rebate_month, alert.total_rebate_amount AS month_amount,
       historical_avg,
       100 * (historical_avg - alert.total_rebate_amount) / historical_avg AS decline_pct,
       CASE WHEN alert.rebate_month = (SELECT latest FROM latest_rebate_month) THEN 'pending'
            WHEN later.affiliate_id IS NULL THEN 'silent'
            WHEN later.total_rebate_amount * earlier_months * 10 < earlier_total * 3 THEN 'still_low'
            ELSE 'recovered' END AS outcome
FROM shop_month_history AS alert
LEFT JOIN affiliate_monthly_summary AS later
    ON later.affiliate_id = alert.affiliate_id
    AND @first_day(later.rebate_month) = @first_day(alert.rebate_month) + INTERVAL 1 MONTH
WHERE earlier_total > 0 AND alert.total_rebate_amount * earlier_months * 10 < earlier_total * 3

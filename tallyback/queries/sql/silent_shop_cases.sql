WITH shop_calendar AS (
    SELECT affiliate_id, unnest((SELECT list(month) FROM rebate_calendar)) AS rebate_month
    FROM standardize_affiliate WHERE affiliate_id IS NOT NULL
),
silent AS (
    SELECT *, @first_day(rebate_month) + INTERVAL 1 MONTH AS month_after,
           year(month_after) * 12 + month(month_after)
               - row_number() OVER (PARTITION BY affiliate_id ORDER BY rebate_month) AS run
    FROM shop_calendar ANTI JOIN standardize_rebate USING (affiliate_id, rebate_month)
),
runs AS (
    SELECT affiliate_id, min(rebate_month) AS opened_month, max(month_after) AS ended,
           count(*)::INTEGER AS silent_months,
           max(rebate_month) = (SELECT latest FROM latest_rebate_month) AS is_open
    FROM silent GROUP BY affiliate_id, run
)
SELECT affiliate_id, opened_month, if(is_open, NULL, @month(ended)) AS resolved_month,
       silent_months, if(is_open, 'open', 'resolved') AS status
FROM runs

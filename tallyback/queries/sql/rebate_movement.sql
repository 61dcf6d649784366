WITH shop_calendar AS (
    SELECT affiliate_id, min(rebate_month) AS first_month,
           (SELECT latest FROM latest_rebate_month) AS last_month
    FROM affiliate_monthly_summary
    GROUP BY affiliate_id
),
every_month AS (
    SELECT affiliate_id, first_month,
           unnest(generate_series(@first_day(first_month), @first_day(last_month), INTERVAL 1 MONTH)) AS day
    FROM shop_calendar
),
compared AS (
    SELECT rebate_month, first_month, total_rebate_amount AS amount,
           lag(total_rebate_amount) OVER (PARTITION BY affiliate_id ORDER BY rebate_month) AS previous
    FROM (SELECT *, @month(day) AS rebate_month FROM every_month)
    LEFT JOIN affiliate_monthly_summary USING (affiliate_id, rebate_month)
)
SELECT rebate_month,
       CASE WHEN rebate_month = first_month THEN 'new'
            WHEN previous IS NULL THEN 'returned'
            WHEN amount IS NULL THEN 'silent'
            WHEN amount > previous THEN 'grew'
            WHEN amount < previous THEN 'shrank'
            ELSE 'steady' END AS movement,
       count(*) AS shop_count,
       coalesce(sum(previous), 0) AS previous_amount,
       coalesce(sum(amount), 0) AS current_amount,
       current_amount - previous_amount AS change
FROM compared
WHERE amount IS NOT NULL OR previous IS NOT NULL
GROUP BY 1, 2

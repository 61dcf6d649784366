SELECT partner_id, month AS rebate_month,
       max(feed.rebate_month) FILTER (feed.rebate_month < month) AS last_reported_month,
       min(feed.rebate_month) FILTER (feed.rebate_month > month) AS next_reported_month,
       avg(transaction_count) AS expected_transactions,
       avg(total_rebate_amount) AS expected_amount
FROM (SELECT *, unnest((SELECT list(month) FROM rebate_calendar)) AS month
      FROM partner_monthly_summary) AS feed
GROUP BY partner_id, month
HAVING last_reported_month IS NOT NULL AND NOT bool_or(feed.rebate_month = month)

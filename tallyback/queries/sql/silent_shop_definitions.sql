WITH latest AS (SELECT date_trunc('month', max(transaction_date)) AS month FROM int_rebates)
SELECT affiliate_id,
       count(is_exception) AS line_count,
       count(*) FILTER (exception_type LIKE '%amount') AS amount_exceptions,
       line_count = 0 AS never_active,
       (SELECT month IS NOT NULL FROM latest)
           AND count(*) FILTER (transaction_date >= (SELECT month FROM latest)) = 0
           AS absent_latest_month,
       amount_exceptions > 0 AS silent_loose,
       silent_loose AND amount_exceptions = line_count AS silent_strict
FROM (SELECT DISTINCT affiliate_id FROM int_affiliates WHERE affiliate_id IS NOT NULL)
LEFT JOIN int_rebates USING (affiliate_id)
GROUP BY affiliate_id

WITH keyed AS (
    SELECT * FROM standardize_rebate
    WHERE affiliate_id IS NOT NULL AND partner_id IS NOT NULL AND rebate_month IS NOT NULL
),
pairs AS (
    SELECT affiliate_id, partner_id,
           max(rebate_month) AS last_month,
           count(*) AS history_lines,
           coalesce(sum(net_amount), 0) AS history_amount
    FROM keyed
    GROUP BY ALL
),
compared AS (
    SELECT pairs.*,
           count(*) FILTER (rebate_month > last_month) AS shop_lines_since,
           count(*) FILTER (rebate_month <= last_month) AS shop_lines_until
    FROM pairs JOIN keyed USING (affiliate_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (shop_lines_until),
       history_lines * shop_lines_since / shop_lines_until AS expected_lines,
       history_amount::DOUBLE * shop_lines_since / shop_lines_until AS expected_amount
FROM compared
WHERE history_lines >= 5 AND history_lines * shop_lines_since >= 5 * shop_lines_until

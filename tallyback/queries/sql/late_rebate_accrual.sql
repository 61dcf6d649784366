WITH originals AS (
    SELECT partner_id, rebate_date, net_amount, min(received_at)::DATE AS day,
           max(max(received_at)) OVER ()::DATE AS today
    FROM flagged_lines
    GROUP BY transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, rebate_date,
             gross_sales, bad_data_flag
),
aged AS (
    SELECT @integer_id(partner_id) AS partner_id, net_amount,
           date_trunc('month', rebate_date)::DATE AS month_start,
           today,
           day - month_start AS age_on_arrival,
           datediff('month', month_start, today) AS months_ago
    FROM originals
),
calendar AS (
    SELECT DISTINCT partner_id, today,
           (date_trunc('month', today) - to_months(unnest([1, 2, 3, 4, 5, 6])))::DATE AS month_start
    FROM aged
    WHERE partner_id IS NOT NULL AND months_ago BETWEEN 1 AND 6
),
open_months AS (
    SELECT partner_id, @month(month_start) AS rebate_month, today - month_start AS age,
           count(age_on_arrival) AS received_lines,
           coalesce(sum(net_amount), 0) AS received_amount
    FROM calendar LEFT JOIN aged USING (partner_id, month_start, today)
    GROUP BY ALL
),
compared AS (
    SELECT open_months.*, avg((age_on_arrival <= age)::INTEGER) AS usual_share
    FROM open_months LEFT JOIN (FROM aged WHERE months_ago > 6) USING (partner_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (age),
       (1 - usual_share) * sum(received_lines) OVER supplier / nullif(sum(usual_share) OVER supplier, 0)
           AS outstanding_lines,
       (1 - usual_share) * sum(received_amount) OVER supplier / nullif(sum(usual_share) OVER supplier, 0)
           AS outstanding_amount
FROM compared
WINDOW supplier AS (PARTITION BY partner_id)

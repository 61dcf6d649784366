WITH sorted AS (
    SELECT rebate_month, count(*) - 1 AS last,
           list(total_rebate_amount::DECIMAL(30, 8) ORDER BY total_rebate_amount) AS totals
    FROM affiliate_monthly_summary GROUP BY rebate_month HAVING count(*) >= 4
),
fences AS (
    SELECT rebate_month,
           (totals[last // 4 + 1] * (4 - last % 4) + totals[last // 4 + 2] * (last % 4)) * 0.25 AS q1,
           (totals[3 * last // 4 + 1] * (4 - 3 * last % 4)
               + totals[3 * last // 4 + 2] * (3 * last % 4)) * 0.25 AS q3,
           q1 - 1.5 * (q3 - q1) AS low,
           q3 + 1.5 * (q3 - q1) AS high
    FROM sorted
)
SELECT affiliate_id, rebate_month, total_rebate_amount, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence
FROM affiliate_monthly_summary JOIN fences USING (rebate_month)
WHERE total_rebate_amount::DECIMAL(38, 11) NOT BETWEEN low AND high

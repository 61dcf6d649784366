SELECT partner_id, affiliate_id,
       count(*) AS reconciled_lines,
       count(*) FILTER (gap_amount > 0.01) AS underpaid_lines,
       sum(expected_amount) AS expected_total,
       sum(actual_amount) AS actual_total,
       sum(gap_amount) AS gap_total,
       row_number() OVER (PARTITION BY partner_id ORDER BY sum(gap_amount) DESC, affiliate_id)
           AS claim_rank
FROM rebate_reconciliation
WHERE partner_id IS NOT NULL AND affiliate_id IS NOT NULL AND gap_amount IS NOT NULL
GROUP BY partner_id, affiliate_id
HAVING underpaid_lines > 0 AND gap_total > 0

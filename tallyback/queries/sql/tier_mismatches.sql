WITH tried AS (
    SELECT *, unnest([1, 2, 3, 4, 5])::BIGINT AS paid_tier, unnest([0.05, 0.07, 0.10, 0.12, 0.15]) AS paid_rate
    FROM rated_lines
    WHERE net_amount > 0 AND gross_sales > 0
),
best AS (
    SELECT affiliate_id, contract_rate, paid_tier, paid_rate,
           count(*) AS priced_lines,
           count(*) FILTER (abs(gross_sales * paid_rate - net_amount) <= 0.01) AS matching_lines,
           sum(gross_sales) AS sold,
           sum(gross_sales * contract_rate - net_amount)::DECIMAL(38, 10) AS gap_total
    FROM tried
    GROUP BY affiliate_id, contract_rate, paid_tier, paid_rate
    QUALIFY row_number() OVER (PARTITION BY affiliate_id ORDER BY matching_lines DESC, paid_tier DESC) = 1
)
SELECT affiliate_id, affiliate_name, program_tier,
       contract_rate::DOUBLE AS contract_rate,
       paid_tier,
       paid_rate::DOUBLE AS paid_rate,
       priced_lines, matching_lines,
       sold::DOUBLE * (contract_rate - paid_rate) AS amount_at_stake,
       gap_total
FROM best JOIN standardize_affiliate USING (affiliate_id)
WHERE matching_lines >= 5 AND 2 * matching_lines > priced_lines AND contract_rate != paid_rate

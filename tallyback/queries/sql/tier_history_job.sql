WITH settings AS (
    SELECT affiliate_id, NULL::TIMESTAMP AS valid_from, start.program_tier
    FROM roster_upsert LEFT JOIN standardize_affiliate AS start USING (affiliate_id)
    UNION ALL
    SELECT entity_id, received_at, last(shop.program_tier ORDER BY file_id, record_no)
    FROM conform_dimension_feeds AS shop JOIN feed_rows USING (file_id, record_no)
    WHERE shop.kind = 'affiliate' AND entity_id IS NOT NULL AND 'program_tier' IN carried
    GROUP BY entity_id, received_at
),
changes AS (
    SELECT * FROM settings
    QUALIFY valid_from IS NULL OR program_tier IS DISTINCT FROM
        lag(program_tier) OVER (PARTITION BY affiliate_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY affiliate_id ORDER BY valid_from NULLS FIRST) AS valid_to,
           CASE program_tier WHEN 2 THEN 0.07 WHEN 3 THEN 0.10 WHEN 4 THEN 0.12 WHEN 5 THEN 0.15
                             ELSE 0.05 END AS rate
    FROM changes
),
priced AS (
    SELECT * FROM standardize_rebate WHERE gross_sales IS NOT NULL AND net_amount IS NOT NULL
)
SELECT periods.affiliate_id, valid_from, valid_to, program_tier,
       count(net_amount) AS line_count,
       coalesce(sum(gross_sales * rate), 0)::DECIMAL(38, 10) AS expected_total,
       coalesce(sum(net_amount), 0)::DECIMAL(38, 8) AS actual_total,
       coalesce(sum(gross_sales * rate - net_amount), 0)::DECIMAL(38, 10) AS gap_total
FROM periods LEFT JOIN priced
    ON periods.affiliate_id = priced.affiliate_id
    AND rebate_date >= coalesce(valid_from, '-infinity') AND rebate_date < coalesce(valid_to, 'infinity')
GROUP BY ALL

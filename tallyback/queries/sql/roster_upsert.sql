WITH settings AS (
    SELECT affiliate_id, affiliate_name, parent_id, state, program_tier, 0 AS step,
           ['affiliate_name', 'parent_id', 'state', 'program_tier'] AS carried
    FROM standardize_affiliate
    UNION ALL
    SELECT entity_id, entity_name, shop.parent_id, shop.state, shop.program_tier,
           row_number() OVER (ORDER BY received_at, file_id, record_no), carried
    FROM conform_dimension_feeds AS shop JOIN feed_rows USING (file_id, record_no)
    WHERE shop.kind = 'affiliate'
),
final AS (
    SELECT affiliate_id,
           last(affiliate_name ORDER BY step) FILTER ('affiliate_name' IN carried) AS affiliate_name,
           last(parent_id ORDER BY step) FILTER ('parent_id' IN carried) AS parent_id,
           last(state ORDER BY step) FILTER ('state' IN carried) AS state,
           last(program_tier ORDER BY step) FILTER ('program_tier' IN carried) AS program_tier
    FROM settings WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id
)
SELECT final.*,
       CASE WHEN start.affiliate_id IS NULL THEN 'inserted'
            WHEN final.affiliate_name IS DISTINCT FROM start.affiliate_name
                OR final.parent_id IS DISTINCT FROM start.parent_id
                OR final.state IS DISTINCT FROM start.state
                OR final.program_tier IS DISTINCT FROM start.program_tier THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM final LEFT JOIN standardize_affiliate AS start USING (affiliate_id)

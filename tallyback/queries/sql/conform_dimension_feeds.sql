WITH cleaned AS (
    SELECT *,
           @clean_id(affiliate_id) AS shop,
           @clean_id(parent_id) AS parent,
           coalesce(parent, shop) AS owner,
           @clean(program_tier) AS tier,
           @clean_id(partner_id) AS supplier_id
    FROM feed_rows
)
SELECT file_id, record_no, kind,
       @integer_id(shop) AS entity_id,
       CASE WHEN 'affiliate_name' IN carried THEN @clean(affiliate_name) ELSE 'Unknown' END
           AS entity_name,
       @integer_id(parent) AS parent_id,
       @integer_id(owner) AS unified_parent_id,
       @clean(state) AS state,
       @integer_id(tier) AS program_tier,
       NULL::VARCHAR AS partner_type
FROM cleaned WHERE kind = 'affiliate'
UNION ALL
SELECT file_id, record_no, kind, @integer_id(supplier_id), @clean(partner_name),
       NULL, NULL, NULL, NULL, @clean(partner_type)
FROM cleaned WHERE kind = 'partner'

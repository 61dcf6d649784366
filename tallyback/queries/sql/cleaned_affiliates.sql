SELECT line_no,
       @clean_id(affiliate_id) AS affiliate_id,
       @clean(affiliate_name) AS affiliate_name,
       @clean_id(parent_id) AS parent_id,
       @clean(state) AS state,
       @clean(program_tier) AS program_tier
FROM bronze_affiliates

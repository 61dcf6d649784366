WITH numbered AS (
    SELECT *, @integer_id(affiliate_id) AS id, coalesce(parent_id, affiliate_id) AS owner
    FROM cleaned_affiliates
)
SELECT id AS affiliate_id,
       affiliate_name,
       lower(affiliate_name) AS normalized_name,
       @integer_id(parent_id) AS parent_id,
       @integer_id(owner) AS unified_parent_id,
       state,
       @integer_id(program_tier) AS program_tier
FROM numbered
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1

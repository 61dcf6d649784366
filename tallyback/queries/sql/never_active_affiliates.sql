SELECT line_no, @integer_id(affiliate_id) AS affiliate_id, affiliate_name, parent_id, state,
       program_tier
FROM cleaned_affiliates
WHERE line_no NOT IN (SELECT line_no FROM matched_activity)

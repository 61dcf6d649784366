WITH numbered AS (SELECT *, @integer_id(partner_id) AS id FROM cleaned_partners)
SELECT id AS partner_id, partner_name, partner_type
FROM numbered
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1

SELECT line_no,
       @clean_id(partner_id) AS partner_id,
       @clean(partner_name) AS partner_name,
       @clean(partner_type) AS partner_type
FROM bronze_partners

SELECT * REPLACE (upper(trim(partner_name, ' ')) AS partner_name,
                  upper(trim(partner_type, ' ')) AS partner_type)
FROM stg_partners

SELECT * REPLACE (upper(trim(affiliate_name, ' ')) AS affiliate_name,
                  upper(trim(state, ' ')) AS state,
                  upper(trim(program_tier, ' ')) AS program_tier)
FROM stg_affiliates

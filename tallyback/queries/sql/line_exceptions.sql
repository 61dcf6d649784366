WITH identified AS (
    SELECT *,
           regexp_replace(rtrim(net_amount::VARCHAR, '0'), '\.$', '.0') AS amount_text,
           concat_ws('|', nullif(transaction_id, ''), partner_id, nullif(memo, ''), amount_text)
               AS content,
           'rebate_' || sha256(coalesce(nullif(content, ''), affiliate_id))[:16] AS row_id
    FROM checked_lines
)
SELECT row_id, 'rebate' AS source, error_type, severity, field, received_at AS detected_at,
       'open' AS status
FROM identified,
     (VALUES (affiliate_id IS NULL, 'null_affiliate_id', 'HIGH', 'affiliate_id'),
             (partner_id IS NULL, 'null_partner_id', 'HIGH', 'partner_id'),
             (bad_tran_date, 'bad_date', 'HIGH', 'tran_date'),
             (bad_rebate_date, 'bad_date', 'HIGH', 'rebate_date'),
             (is_negative, 'negative_amount', 'MEDIUM', 'net_amount'),
             (is_unrecognized, 'unrecognized_partner', 'MEDIUM', 'partner_id')
     ) AS rules(failed, error_type, severity, field)
WHERE failed

WITH parsed AS (
    SELECT transaction_id, affiliate_id, partner_id, memo, received_at,
           tran_date AS tran_text,
           rebate_date AS rebate_text,
           @moment(tran_date) AS tran_date,
           @moment(rebate_date) AS rebate_date,
           regexp_replace(net_amount, '[$,\t-\r\x{85}\pZ]', '', 'g') AS bare_amount,
           @number(bare_amount) AS net_amount,
           @number(gross_sales) AS gross_sales
    FROM cleaned_rebates
)
SELECT *,
       @month(rebate_date) AS rebate_month,
       @month(tran_date) AS tran_month,
       coalesce(tran_text != '' AND tran_date IS NULL, false) AS bad_tran_date,
       coalesce(rebate_text != '' AND rebate_date IS NULL, false) AS bad_rebate_date,
       coalesce(net_amount < 0, false) AS is_negative,
       coalesce(NOT list_contains(
           (SELECT list(partner_id) FROM silver_partner WHERE partner_id IS NOT NULL), partner_id
       ), false) AS is_unrecognized
FROM parsed

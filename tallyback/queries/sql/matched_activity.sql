WITH shops AS (SELECT *, @integer_id(affiliate_id) AS id FROM cleaned_affiliates),
     lines AS (SELECT *, @integer_id(affiliate_id) AS id FROM typed_rebate_lines)
SELECT id AS affiliate_id, line_no, affiliate_name, state, program_tier,
       transaction_id, partner_id, tran_date, net_amount
FROM shops JOIN lines USING (id)

SELECT transaction_id,
       @integer_id(affiliate_id) AS affiliate_id,
       @integer_id(partner_id) AS partner_id,
       tran_date, memo, net_amount, rebate_date, gross_sales, bad_data_flag, rebate_month
FROM silver_rebate

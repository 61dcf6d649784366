SELECT transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, rebate_date,
       gross_sales,
       affiliate_id IS NULL OR partner_id IS NULL OR bad_tran_date OR bad_rebate_date
           OR is_negative OR is_unrecognized AS bad_data_flag,
       rebate_month, tran_month, received_at
FROM checked_lines

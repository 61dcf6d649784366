SELECT @clean(transaction_id) AS transaction_id,
       @clean_id(affiliate_id) AS affiliate_id,
       @clean_id(partner_id) AS partner_id,
       @clean(transaction_date) AS tran_date,
       @clean(memo) AS memo,
       @clean(net_amount) AS net_amount,
       @clean(rebate_date) AS rebate_date,
       @clean(gross_sales) AS gross_sales,
       received_at
FROM bronze_rebates

SELECT transaction_id, affiliate_id::VARCHAR AS affiliate_id, partner_id::VARCHAR AS partner_id,
       transaction_date, memo, round(net_amount, 2)::DECIMAL(18, 2) AS net_amount
FROM source_rebates

WITH cleaned AS (
    SELECT file_id, record_no, carried,
           @clean(transaction_id) AS transaction_id,
           @clean(affiliate_id) AS shop,
           @clean(partner_id) AS supplier_id,
           @clean(tran_date) AS bought,
           @clean(memo) AS memo,
           regexp_replace(@clean(net_amount), '[$,\t-\r\x{85}\pZ]', '', 'g') AS amount,
           @clean(rebate_date) AS credited,
           @clean(gross_sales) AS gross
    FROM feed_rows WHERE kind = 'rebate'
)
SELECT file_id, record_no, transaction_id,
       @integer_id(shop) AS affiliate_id,
       @integer_id(supplier_id) AS partner_id,
       @moment(bought) AS tran_date,
       memo,
       @number(amount) AS net_amount,
       @moment(credited) AS rebate_date,
       @number(gross) AS gross_sales,
       CASE WHEN 'rebate_date' IN carried THEN @month(rebate_date) ELSE @month(tran_date) END
           AS rebate_month
FROM cleaned

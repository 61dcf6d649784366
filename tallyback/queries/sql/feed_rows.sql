WITH headers AS (
    SELECT file_id, list(canonical_name ORDER BY position) AS carried
    FROM feed_header_mapping GROUP BY file_id
),
numbered AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS cells
    FROM feed_records
)
SELECT file_id, record_no, kind, received_at, carried,
       cells[list_position(carried, 'transaction_id')] AS transaction_id,
       cells[list_position(carried, 'affiliate_id')] AS affiliate_id,
       cells[list_position(carried, 'partner_id')] AS partner_id,
       cells[list_position(carried, 'tran_date')] AS tran_date,
       cells[list_position(carried, 'memo')] AS memo,
       cells[list_position(carried, 'net_amount')] AS net_amount,
       cells[list_position(carried, 'rebate_date')] AS rebate_date,
       cells[list_position(carried, 'gross_sales')] AS gross_sales,
       cells[list_position(carried, 'affiliate_name')] AS affiliate_name,
       cells[list_position(carried, 'parent_id')] AS parent_id,
       cells[list_position(carried, 'state')] AS state,
       cells[list_position(carried, 'program_tier')] AS program_tier,
       cells[list_position(carried, 'partner_name')] AS partner_name,
       cells[list_position(carried, 'partner_type')] AS partner_type
FROM numbered JOIN headers USING (file_id) JOIN feed_files USING (file_id)
WHERE record_no > 0 AND len(cells) = len(carried)

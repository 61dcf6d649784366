WITH aliases(kind, names) AS (VALUES
    ('rebate', ['tran_date', 'trandate', 'transaction_date']),
    ('rebate', ['net_amount', 'netamount', 'net_amt', 'amount']),
    ('rebate', ['gross_sales', 'grosssales', 'gross_amount', 'sales_amount', 'total_sales']),
    ('affiliate', ['affiliate_id', 'id']),
    ('affiliate', ['affiliate_name', 'companyname', 'company_name', 'name']),
    ('affiliate', ['parent_id', 'parent']),
    ('affiliate', ['program_tier', 'program_tier_id_tier', 'sponsor_tier', 'paint_sponsor']),
    ('partner', ['partner_name', 'name', 'partnername'])
)
SELECT file_id, position, label, normalized_name,
       CASE WHEN names IS NOT NULL AND 1 = row_number() OVER (
                PARTITION BY file_id, names ORDER BY list_position(names, normalized_name))
            THEN names[1] ELSE normalized_name END AS canonical_name
FROM feed_labels
JOIN feed_file_audit AS audit USING (file_id)
LEFT JOIN aliases ON aliases.kind = audit.kind AND list_contains(names, normalized_name)
WHERE status = 'accepted'

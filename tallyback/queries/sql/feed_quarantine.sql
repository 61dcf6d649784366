WITH numbered AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(texts) AS content,
           len(unnest(records)) - len(records[1]) AS surplus
    FROM feed_records JOIN feed_file_audit USING (file_id)
    WHERE status = 'accepted'
)
SELECT file_id, record_no, if(surplus < 0, 'too_few_fields', 'too_many_fields') AS reason, content
FROM numbered WHERE surplus != 0
UNION ALL
SELECT file_id, NULL, status, body
FROM feed_files JOIN feed_file_audit USING (file_id) WHERE status != 'accepted'

WITH judged AS (
    SELECT file_id, kind, records,
           CASE WHEN is_broken THEN 'broken'
                WHEN coalesce(len(records), 0) = 0 THEN 'empty'
                WHEN file_id IN (SELECT file_id FROM feed_labels
                                 GROUP BY file_id, normalized_name HAVING count(*) > 1)
                THEN 'header_clash'
                WHEN row_number() OVER (PARTITION BY kind, body ORDER BY received_at, file_id) > 1
                THEN 'resent'
                ELSE 'accepted' END AS status,
           len(list_filter(records[2:], lambda cells: len(cells) = len(records[1]))) AS good
    FROM feed_files JOIN feed_records USING (file_id)
)
SELECT file_id, kind, status,
       CASE WHEN status = 'accepted' THEN good END AS good_records,
       CASE WHEN status = 'accepted' THEN len(records) - 1 - good END AS bad_records
FROM judged

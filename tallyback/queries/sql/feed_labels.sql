WITH labels AS (
    SELECT file_id, generate_subscripts(records[1], 1)::INTEGER AS position, unnest(records[1]) AS label
    FROM feed_records
),
joined AS (
    SELECT *, regexp_replace(@trim(label), '[-\t-\r\x{85}\pZ]+', '_', 'g') AS words FROM labels
)
SELECT file_id, position, label,
       lower(regexp_replace(regexp_replace(words, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS normalized_name
FROM joined

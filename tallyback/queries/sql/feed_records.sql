WITH texts AS (
    SELECT file_id, regexp_replace(body, '^\x{FEFF}', '') || chr(13) || chr(10) AS text
    FROM feed_files
),
lines AS (
    SELECT file_id,
           regexp_extract_all(text, @csv_field() || '(?:,' || @csv_field() || ')*\r?\n') AS lines,
           array_to_string(lines, '') != text AS is_broken
    FROM texts
),
records AS (
    SELECT file_id, is_broken,
           [regexp_replace(line, '\r?\n$', '') FOR line IN lines
            IF NOT regexp_full_match(line, '\r?\n')] AS records
    FROM lines
)
SELECT file_id, is_broken, records AS texts,
       [[CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
         FOR field IN regexp_extract_all(record || ',', @csv_field() || ',')]
        FOR record IN records] AS records
FROM records

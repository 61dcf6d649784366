SELECT table_name, column_name, key_value, count(*) AS row_count
FROM (SELECT table_name, column_name, unnest(key_values) AS key_value
      FROM checked_keys WHERE must_be_unique)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

SELECT table_name, column_name, len(key_values) - list_count(key_values) AS null_rows,
       len(key_values) AS table_rows
FROM checked_keys
WHERE null_rows > 0

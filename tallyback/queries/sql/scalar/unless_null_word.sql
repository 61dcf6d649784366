CASE WHEN $value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN $value END

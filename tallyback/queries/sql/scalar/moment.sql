CASE WHEN regexp_matches($value, '^0000|0000$') THEN NULL
     WHEN regexp_full_match($value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
     THEN try_cast($value AS TIMESTAMP)
     WHEN regexp_full_match($value, '\d\d?/\d\d?/\d{4}') THEN try_strptime($value, '%m/%d/%Y') END

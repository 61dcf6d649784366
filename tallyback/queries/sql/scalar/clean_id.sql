nullif(regexp_replace(@clean($value), '^([0-9]+)\.0$', '\1'), '')

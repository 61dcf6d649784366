SELECT COLUMNS(*)::VARCHAR FROM source_affiliates

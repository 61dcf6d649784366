SELECT COLUMNS(*)::VARCHAR FROM source_partners

TIMESTAMP '2026-01-01'

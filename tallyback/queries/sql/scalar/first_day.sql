CAST($value || '-01' AS DATE)

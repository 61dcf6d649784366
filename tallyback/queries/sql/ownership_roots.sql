WITH RECURSIVE links AS (
    SELECT affiliate_id AS child, parent_id FROM standardize_affiliate WHERE parent_id != affiliate_id
),
walks(affiliate_id, path) AS (
    SELECT affiliate_id, [affiliate_id] FROM standardize_affiliate WHERE affiliate_id IS NOT NULL
    UNION ALL
    SELECT affiliate_id, list_append(path, parent_id)
    FROM walks JOIN links ON child = path[-1]
    WHERE NOT list_contains(path, parent_id)
),
ended AS (
    SELECT affiliate_id, path[-1] AS root_id, (len(path) - 1)::INTEGER AS depth,
           count(*) OVER (PARTITION BY path[-1]) AS group_size
    FROM walks WHERE path[-1] NOT IN (SELECT child FROM links)
)
SELECT affiliate_id, root_id, depth, group_size, root_id IS NULL AS is_circular
FROM standardize_affiliate LEFT JOIN ended USING (affiliate_id)
WHERE affiliate_id IS NOT NULL

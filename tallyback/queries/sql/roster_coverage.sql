SELECT (SELECT count(*) FROM bronze_affiliates) AS affiliate_rows,
       (SELECT count(*) FROM bronze_rebates) AS rebate_rows,
       count(*) AS matched_rows,
       count(DISTINCT affiliate_id) AS active_affiliates,
       (SELECT count(*) FROM never_active_affiliates) AS never_active_rows
FROM matched_activity

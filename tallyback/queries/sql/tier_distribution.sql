SELECT program_tier, count(*) AS site_count
FROM mart_affiliate_summary
GROUP BY program_tier
ORDER BY site_count DESC, program_tier NULLS LAST

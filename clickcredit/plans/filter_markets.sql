SELECT 'order_facts' AS table_name, trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS site, CAST(count(*) AS BIGINT) AS rows
FROM order_facts WHERE trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('MLA', 'MLB', 'MLM', 'MCO') GROUP BY 2
UNION ALL
SELECT 'tracked_purchases', site, CAST(count(*) AS BIGINT) FROM tracked_purchases
WHERE site IN ('MLA', 'MLB', 'MLM', 'MCO') AND business_unit = 'ML' GROUP BY site
UNION ALL
SELECT 'web_sessions', site, CAST(count(*) AS BIGINT) FROM web_sessions
WHERE site IN ('MLA', 'MLB', 'MLM', 'MCO') AND business_unit = 'ML' GROUP BY site

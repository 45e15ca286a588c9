SELECT DISTINCT 'order_facts.site' AS source, site AS raw, trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS normalized FROM order_facts WHERE site IS NOT NULL
UNION ALL
SELECT DISTINCT 'tracked_purchases.site', site, trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) FROM tracked_purchases WHERE site IS NOT NULL
UNION ALL
SELECT DISTINCT 'tracked_purchases.item_id', item_id, trim(upper(item_id), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) FROM tracked_purchases WHERE item_id IS NOT NULL

-- needs: semi_join_packs, scan_orders
SELECT p.pack_id, CAST(count(DISTINCT p.purchase_id) AS BIGINT) AS purchases,
       CAST((SELECT count(*) FROM scan_orders o WHERE o.pack_id = p.pack_id) AS BIGINT) AS orders
FROM semi_join_packs p GROUP BY p.pack_id HAVING count(DISTINCT p.purchase_id) >= 2

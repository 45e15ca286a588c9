-- needs: scan_orders, semi_join_packs
SELECT o.order_id, o.pack_id, p.purchase_id, CAST(coalesce(p.purchase_id, o.order_id) AS VARCHAR) AS transaction_id,
       o.site || CAST(o.item_id AS VARCHAR) AS item_key, o.qty
FROM scan_orders o LEFT JOIN semi_join_packs p ON o.pack_id = p.pack_id

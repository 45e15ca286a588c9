WITH pairs AS (SELECT DISTINCT pack_id, purchase_id FROM packs)
SELECT o.order_id, p.purchase_id, CAST(coalesce(p.purchase_id, o.order_id) AS VARCHAR) AS transaction_id
FROM order_facts o LEFT JOIN pairs p ON o.pack_id = p.pack_id

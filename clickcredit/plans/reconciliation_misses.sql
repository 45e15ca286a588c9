-- needs: resolve_transactions, reconcile_purchases, scan_tracked_purchases, scan_orders
WITH missing AS (
    SELECT t.*, o.site, o.order_date FROM resolve_transactions t JOIN scan_orders o ON o.order_id = t.order_id
    WHERE t.order_id NOT IN (SELECT order_id FROM reconcile_purchases)
)
SELECT m.order_id, any_value(m.site) AS site, any_value(m.order_date) AS order_date,
       CASE WHEN bool_or(EXISTS (SELECT 1 FROM scan_tracked_purchases g
                                 WHERE g.site = m.site AND g.transaction_id = m.transaction_id
                                   AND g.item_id = m.item_key AND g.quantity <> m.qty))
            THEN 'quantity_mismatch' ELSE 'untracked' END AS reason
FROM missing m GROUP BY m.order_id

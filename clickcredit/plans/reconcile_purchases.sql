-- needs: resolve_transactions, scan_tracked_purchases, scan_orders
SELECT t.order_id, t.transaction_id, t.item_key, g.visitor_id, g.session_id AS tracking_session_id, g.track_time,
       g.date AS track_date, g.checkout_type, g.revenue_micros
FROM resolve_transactions t
JOIN scan_orders o ON o.order_id = t.order_id
JOIN scan_tracked_purchases g ON g.site = o.site AND g.transaction_id = t.transaction_id
                              AND g.item_id = t.item_key AND g.quantity = t.qty

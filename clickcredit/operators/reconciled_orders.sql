-- needs: scan_orders, scan_packs, scan_tracked_purchases
WITH purchase_keys AS (
    SELECT DISTINCT order_id, purchase_id AS key FROM scan_orders JOIN scan_packs USING (pack_id)
), all_keys AS (
    FROM purchase_keys
    UNION ALL
    SELECT DISTINCT order_id, order_id FROM scan_orders ANTI JOIN purchase_keys USING (order_id)
), lines AS (
    SELECT scan_orders.*, scan_orders.site || scan_orders.item_id::VARCHAR AS item_key, key::VARCHAR AS transaction_id,
           line.date AS track_date, line.visitor_id, line.session_id AS tracking_session_id, line.track_time,
           line.checkout_type, line.revenue_micros
    FROM all_keys
    JOIN scan_orders USING (order_id)
    JOIN scan_tracked_purchases AS line
      ON (line.transaction_id, line.item_id, line.quantity, line.site)
       = (key::VARCHAR, scan_orders.site || scan_orders.item_id::VARCHAR, qty, scan_orders.site)
), newest AS (
    SELECT order_id, max(track_time) AS latest FROM lines GROUP BY order_id
)
SELECT DISTINCT track_date, visitor_id, tracking_session_id, track_time, transaction_id, checkout_type,
       round(revenue_micros::DECIMAL(25, 0) * 0.000001::DECIMAL(7, 6), 2)::DECIMAL(38, 2) AS revenue,
       gmv_flag, unit_price, qty, usd_ratio, order_date, buyer_id, order_id, item_key, pack_id, site,
       id_l1, name_l1, id_l2, name_l2, id_l3, name_l3, deals
FROM lines JOIN newest USING (order_id)
WHERE track_time IS NOT DISTINCT FROM latest

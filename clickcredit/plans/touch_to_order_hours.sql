-- needs: horizon_flags, reconciled_orders
WITH per_order AS (SELECT order_id, min(elapsed_hours) AS elapsed_hours FROM horizon_flags GROUP BY order_id),
     sites AS (SELECT DISTINCT order_id, site FROM reconciled_orders)
SELECT s.site, p.elapsed_hours, CAST(count(*) AS BIGINT) AS orders
FROM per_order p JOIN sites s ON s.order_id = p.order_id GROUP BY s.site, p.elapsed_hours

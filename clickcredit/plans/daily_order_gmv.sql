-- needs: reconciled_orders
WITH per_order AS (
    SELECT DISTINCT order_id, site, order_date,
           CAST(round(CASE WHEN gmv_flag IS TRUE THEN CAST(qty AS DECIMAL(19, 0)) * unit_price * usd_ratio ELSE 0 END, 2)
                AS DECIMAL(38, 2)) AS gmv
    FROM reconciled_orders
)
SELECT site, order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(gmv) AS DECIMAL(38, 2)) AS gmv
FROM per_order GROUP BY site, order_date

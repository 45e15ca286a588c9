SELECT order_id,
       CAST(round(CASE WHEN gmv_flag IS TRUE
                       THEN CAST(item.qty AS DECIMAL(19, 0)) * item.unit_price * usd_ratio ELSE 0 END, 2) AS DECIMAL(38, 2)) AS gmv
FROM order_facts

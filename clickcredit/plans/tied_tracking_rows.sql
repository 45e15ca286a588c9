-- needs: latest_tracking
WITH rows AS (SELECT DISTINCT * FROM latest_tracking)
SELECT order_id, CAST(count(*) AS BIGINT) AS tied_rows, CAST(count(DISTINCT checkout_type) AS BIGINT) AS checkout_types
FROM rows GROUP BY order_id HAVING count(*) >= 2

-- needs: attribution_detail
WITH firsts AS (
    SELECT trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS site, buyer.id AS buyer_id,
           min(order_date) AS order_date, true AS is_new
    FROM order_facts WHERE item.supermarket AND status <> 'cancelled' GROUP BY ALL
), won AS (
    SELECT site, event_label, buyer_id, order_date, order_id, coalesce(max(gmv), 0) AS gmv
    FROM attribution_detail WHERE buyer_id IS NOT NULL GROUP BY ALL
)
SELECT site, event_label, count(DISTINCT buyer_id) AS buyers, count(DISTINCT buyer_id) FILTER (is_new) AS new_buyers,
       sum(gmv)::DECIMAL(38, 2) AS gmv, coalesce(sum(gmv) FILTER (is_new), 0)::DECIMAL(38, 2) AS new_gmv
FROM won LEFT JOIN firsts USING (site, buyer_id, order_date)
GROUP BY site, event_label

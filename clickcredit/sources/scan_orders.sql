-- needs: run_window
SELECT o.order_date,
       trim(upper(o.site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS site,
       o.order_id, o.pack_id,
       o.item.id AS item_id, o.item.qty AS qty, o.item.unit_price AS unit_price,
       o.gmv_flag, o.usd_ratio, o.buyer.id AS buyer_id,
       o.category.id_l1 AS id_l1, o.category.name_l1 AS name_l1,
       o.category.id_l2 AS id_l2, o.category.name_l2 AS name_l2,
       o.category.id_l3 AS id_l3, o.category.name_l3 AS name_l3,
       o.item.deals AS deals
FROM order_facts o, run_window w
WHERE o.order_date BETWEEN w.lo AND w.hi
  AND o.item.supermarket = true
  AND o.status <> 'cancelled'
  AND trim(upper(o.site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('MLA', 'MLB', 'MLM', 'MCO')

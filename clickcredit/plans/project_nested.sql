SELECT order_date, site, order_id, pack_id, item.id AS item_id, item.qty AS qty, item.unit_price AS unit_price,
       gmv_flag, usd_ratio, buyer.id AS buyer_id, category.id_l1 AS id_l1, category.name_l1 AS name_l1,
       category.id_l2 AS id_l2, category.name_l2 AS name_l2, category.id_l3 AS id_l3, category.name_l3 AS name_l3,
       item.deals AS deals, status, item.supermarket AS supermarket
FROM order_facts

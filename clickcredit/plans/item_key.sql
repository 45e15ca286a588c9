SELECT order_id, trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) || CAST(item.id AS VARCHAR) AS item_key FROM order_facts

SELECT order_id, status FROM order_facts WHERE item.supermarket = true AND status <> 'cancelled'

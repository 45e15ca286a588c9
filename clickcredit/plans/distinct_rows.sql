SELECT DISTINCT * FROM tracked_purchases

-- needs: scan_packs, scan_orders
SELECT pack_id, purchase_id FROM scan_packs WHERE pack_id IN (SELECT pack_id FROM scan_orders)

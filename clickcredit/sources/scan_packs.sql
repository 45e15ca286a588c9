-- needs: run_window
SELECT DISTINCT p.pack_id, p.purchase_id
FROM packs p, run_window w
WHERE CAST(p.created_at AS DATE) BETWEEN w.lo AND w.hi

-- needs: run_window
SELECT DISTINCT t.date, t.site, t.visitor_id, t.session_id, t.track_time, t.transaction_id,
       t.checkout_type, t.quantity, t.revenue_micros,
       trim(upper(t.item_id), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS item_id
FROM tracked_purchases t, run_window w
WHERE t.date BETWEEN w.lo AND w.hi
  AND t.business_unit = 'ML'
  AND t.site IN ('MLA', 'MLB', 'MLM', 'MCO')

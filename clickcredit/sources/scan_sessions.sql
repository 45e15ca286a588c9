-- needs: run_window
SELECT s.date, s.site, s.visitor_id, s.visit_start, s.hits
FROM web_sessions s, run_window w
WHERE s.date BETWEEN w.lo AND w.hi
  AND s.business_unit = 'ML'
  AND s.site IN ('MLA', 'MLB', 'MLM', 'MCO')

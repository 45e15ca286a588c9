SELECT date, site, business_unit, visitor_id, visit_start FROM web_sessions

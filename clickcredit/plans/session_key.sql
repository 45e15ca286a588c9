SELECT DISTINCT visitor_id, visit_start, visitor_id || CAST(visit_start AS VARCHAR) AS session_id FROM web_sessions

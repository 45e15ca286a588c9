-- needs: landing_touches
SELECT event_label, platform, site, session_date AS event_date, CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions
FROM landing_touches GROUP BY event_label, platform, site, session_date

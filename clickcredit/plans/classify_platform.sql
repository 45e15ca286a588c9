-- needs: all_landing_hits
SELECT visitor_id, visit_start, time_ms, label AS event_label,
       CASE WHEN app.name = 'Shop iOS' THEN 'iOS' WHEN app.name = 'Shop Android' THEN 'Android'
            WHEN device IN ('desktop', 'tablet', 'UNKNOWN', 'forced_desktop') THEN 'Web Desktop'
            WHEN device = 'mobile' THEN 'Web Mobile' END AS platform
FROM all_landing_hits

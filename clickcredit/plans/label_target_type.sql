-- needs: all_landing_hits
SELECT DISTINCT label AS event_label,
       CASE WHEN label LIKE '%L_=%' THEN 'L' || substr(label, greatest(instr(label, '=') - 1, 1), 1)
            WHEN label LIKE '%DEAL%=%' THEN 'DEAL' END AS target_type
FROM all_landing_hits WHERE label IS NOT NULL

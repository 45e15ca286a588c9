-- needs: explode_hits
SELECT * FROM explode_hits
WHERE contains(action, 'SUPERMERCADO') AND contains(category, 'LANDINGS')
  AND (contains(label, 'DEAL') OR contains(label, '_L1=') OR contains(label, '_L2=') OR contains(label, '_L3='))

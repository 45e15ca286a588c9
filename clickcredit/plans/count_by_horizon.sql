-- needs: attribution_report
SELECT event_label, platform, site, event_date,
       transactions_24h, buyers_24h, items_24h, transactions_48h, buyers_48h, items_48h,
       transactions_72h, buyers_72h, items_72h, transactions_168h, buyers_168h, items_168h
FROM attribution_report

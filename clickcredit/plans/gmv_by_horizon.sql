-- needs: attribution_report
SELECT event_label, platform, site, event_date, gmv_24h, gmv_48h, gmv_72h, gmv_168h FROM attribution_report

-- needs: last_touch
SELECT DISTINCT order_id, touch_time, track_time, date_sub('hour', touch_time, track_time) AS elapsed_hours,
       date_sub('hour', touch_time, track_time) <= 24 AS within_24h,
       date_sub('hour', touch_time, track_time) <= 48 AS within_48h,
       date_sub('hour', touch_time, track_time) <= 72 AS within_72h,
       date_sub('hour', touch_time, track_time) <= 168 AS within_168h
FROM last_touch

SELECT * FROM @volume_by_class QUALIFY step_start > max(step_start) OVER () - INTERVAL 6 HOUR

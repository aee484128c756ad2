-- The click table unchanged.
SELECT user_id, click_time, browse_id, device, dt FROM browse_log

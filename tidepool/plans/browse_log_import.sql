-- The raw click rows loaded on 2024-04-30, repeats and nulls kept.
SELECT user_id, click_time, browse_id, device, dt FROM browse_log WHERE dt = DATE '2024-04-30'

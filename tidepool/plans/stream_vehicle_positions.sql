-- Device number, plate and position of every bus message with at least 15 fields.
WITH m AS (
    SELECT "partition", "offset", string_split(value, ',') AS f FROM topic_records WHERE topic = 'bus_info'
)
SELECT "partition", "offset", f[1] AS deploy_num, f[4] AS plate_num, f[5] AS lglat FROM m WHERE len(f) >= 15

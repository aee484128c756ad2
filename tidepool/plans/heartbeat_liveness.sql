-- Liveness per device at the latest report time with a five-second timeout: the chain of events from
-- the latest register ends at its first gap of five seconds or more.
WITH p AS (
    SELECT CASE WHEN json_valid(value) THEN json_extract_string(value, '$.device') END AS device,
           lower(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.kind') END) AS kind,
           CASE WHEN json_valid(value) THEN TRY_CAST(json_extract(value, '$.report_time') AS BIGINT) END AS ms
    FROM topic_records WHERE topic = 'device_heartbeat'
), ev AS (
    SELECT DISTINCT device, kind, make_timestamp(ms * 1000) AS ts
    FROM p WHERE device IS NOT NULL AND kind IN ('register', 'heartbeat') AND ms IS NOT NULL
), reg AS (
    SELECT device, max(ts) AS r FROM ev WHERE kind = 'register' GROUP BY device
), chain AS (
    SELECT DISTINCT e.device, e.ts FROM ev e JOIN reg USING (device) WHERE e.ts >= reg.r
), linked AS (
    SELECT device, ts, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS prev FROM chain
), brk AS (
    SELECT device, arg_min(prev, ts) AS before_break FROM linked
    WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) >= 5000000 GROUP BY device
), ends AS (
    SELECT device, max(ts) AS last FROM chain GROUP BY device
), st AS (
    SELECT reg.device, coalesce(b.before_break, e.last) AS last_seen, b.before_break IS NULL AS registered
    FROM reg JOIN ends e USING (device) LEFT JOIN brk b USING (device)
)
SELECT d.device, st.last_seen,
       coalesce(st.registered AND epoch_us((SELECT max(ts) FROM ev)) - epoch_us(st.last_seen) < 5000000, false) AS alive
FROM (SELECT DISTINCT device FROM ev) d LEFT JOIN st USING (device)

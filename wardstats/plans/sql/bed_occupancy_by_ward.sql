-- Beds in use per ward and day: each bed stay compared with each day, and with each entry for the busiest moment.
WITH b AS (SELECT DISTINCT * FROM bed_stay
           WHERE ward_id IN (SELECT ward_id FROM ward) AND (left_at IS NULL OR left_at > entered_at)),
days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT CAST(min(entered_at) AS DATE) FROM b),
            (SELECT CAST(max(entered_at) AS DATE) FROM b) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
present AS (SELECT ward_id, day, greatest(entered_at, CAST(day AS TIMESTAMP)) AS since,
                   least(coalesce(left_at, day + INTERVAL 1 DAY), day + INTERVAL 1 DAY) AS until
            FROM b JOIN days ON entered_at < day + INTERVAL 1 DAY AND (left_at IS NULL OR left_at > day)),
busy AS (SELECT ward_id, day, max(n) AS peak FROM (
            SELECT m.ward_id, m.day, m.since, count(*) AS n
            FROM (SELECT DISTINCT ward_id, day, since FROM present) m
            JOIN present p ON p.ward_id = m.ward_id AND p.day = m.day AND p.since <= m.since AND p.until > m.since
            GROUP BY ALL) GROUP BY ALL),
total AS (SELECT ward_id, day, count(*) AS n, sum(epoch(until - since)) AS seconds FROM present GROUP BY ALL)
SELECT w.ward_id, d.day, ward_name, ward_beds, coalesce(n, 0), coalesce(peak, 0),
       coalesce(seconds, 0) / nullif(CAST(ward_beds AS DOUBLE) * 86400, 0)
FROM ward w CROSS JOIN days d LEFT JOIN total t ON t.ward_id = w.ward_id AND t.day = d.day
LEFT JOIN busy b ON b.ward_id = w.ward_id AND b.day = d.day

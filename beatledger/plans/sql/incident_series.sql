WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.seq, b.seq AS neighbour
    FROM (SELECT *, event_time::DATE + unnest([-1, 0, 1]) AS searched_day FROM mapped_incidents) a
    JOIN mapped_incidents b ON b.iucr = a.iucr AND b.event_time::DATE = a.searched_day
    WHERE regexp_matches(a.iucr, '[^\x00-\x20]')
        AND abs(epoch_ms(a.event_time) - epoch_ms(b.event_time)) <= 86400000
        AND 2 * 6371000 * asin(least(1, sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
        ))) <= 200
),
reached(seq, origin) AS (
    SELECT seq, seq FROM links GROUP BY seq HAVING seq = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (seq)
)
SELECT
    incident_id, series_seq,
    count(*) OVER series AS series_size,
    min(event_time) OVER series AS series_start,
    max(event_time) OVER series AS series_end
FROM mapped_incidents
JOIN (SELECT seq, min(origin) AS series_seq FROM reached GROUP BY seq) USING (seq)
WINDOW series AS (PARTITION BY series_seq)
QUALIFY series_size > 1

-- Every archived record with its event time, plain flags, and whether it has an ID and a place.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(received_at)) AS received_at,
        coalesce(arrest, false) AS arrest,
        coalesce(domestic, false) AS domestic
    ),
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
        THEN try_cast(date_text[1:23] AS TIMESTAMP) END AS event_time,
    coalesce(regexp_matches(incident_id, '[^\x00-\x20]'), false) AS has_id,
    -- Parquet statistics leave NaN out, so DuckDB may take a bare range check to be always true.
    isnan(latitude) OR latitude NOT BETWEEN -90 AND 90 AS bad_latitude,
    isnan(longitude) OR longitude NOT BETWEEN -180 AND 180 AS bad_longitude,
    coalesce(NOT bad_latitude AND NOT bad_longitude, false) AS is_located
FROM incidents

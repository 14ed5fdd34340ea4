WITH s AS (SELECT sensor_id, arg_max(latlong, seq) AS latlong, arg_max(deleted, seq) AS deleted
           FROM sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT r.seq, r.sensor_id,
       'Sensor ' || r.sensor_id || ' located at ' || coalesce(s.latlong, 'null') || ' had reading ' || CAST(r.reading AS VARCHAR) AS description
FROM r JOIN s ON s.sensor_id = r.sensor_id AND NOT s.deleted
WHERE r.reading IS NOT NULL

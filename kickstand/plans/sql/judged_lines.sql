-- Every export line with its status and its fields as text.
WITH cut AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS field
    FROM trip_file_lines
)
SELECT file_name, line_no, field,
       CASE
           WHEN line = '' THEN 'blank'
           WHEN len(raw) <> 13 OR array_to_string(raw, ',') <> line THEN 'bad_shape'
           WHEN field = [
               'ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
               'start_station_id', 'end_station_name', 'end_station_id', 'start_lat', 'start_lng',
               'end_lat', 'end_lng', 'member_casual'
           ] THEN 'header'
           WHEN list_bool_or([
               NOT regexp_full_match(f, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
               OR try_cast(f[:19] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM f[:19]
               FOR f IN field[3:4]
           ]) THEN 'bad_time'
           WHEN list_bool_or([NOT regexp_full_match(f, '-?\d+(\.\d+)?') FOR f IN field[9:12]])
               THEN 'bad_number'
           ELSE 'good'
       END AS status
FROM cut

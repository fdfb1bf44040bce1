SELECT file_name,
       count(*) AS total_lines,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
       count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'bad_time') AS bad_time_lines,
       count(*) FILTER (status = 'bad_number') AS bad_number_lines,
       count(*) FILTER (status = 'good') AS good_lines,
       arg_min(status, line_no) = 'header' AS starts_with_header,
       min(try_cast(field[3] AS TIMESTAMP)) FILTER (status = 'good') AS first_start,
       max(try_cast(field[3] AS TIMESTAMP)) FILTER (status = 'good') AS last_start
FROM ${judged_lines}
GROUP BY file_name

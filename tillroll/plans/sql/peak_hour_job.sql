SELECT category, hour AS peak_hour, purchases,
       category || chr(9) || 'Most Popular Hour: ' || hour || ' with ' || purchases || ' purchases'
           AS report_line
FROM (${stream_peak_hour_files})
WHERE is_peak

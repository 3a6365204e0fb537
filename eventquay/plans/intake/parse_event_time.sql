SELECT file_name, line_no, event_id, sent."timestamp" AS sent, "timestamp"
FROM {{screened_feed}}

SELECT file_name, line_no, event_id, event_type, user_id, "timestamp"
FROM {{screened_feed}}
WHERE has_type

SELECT file_name, line_no, event_id, metadata, device, browser, location
FROM {{screened_feed}}

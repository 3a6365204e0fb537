SELECT file_name, line_no, event_id, reasons FROM {{screened_feed}} WHERE reasons <> ''

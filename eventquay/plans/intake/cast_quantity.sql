SELECT file_name, line_no, event_id, sent.quantity AS sent, quantity
FROM {{screened_feed}}

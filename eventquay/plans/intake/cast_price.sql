SELECT file_name, line_no, event_id, sent.price AS sent, price
FROM {{screened_feed}}

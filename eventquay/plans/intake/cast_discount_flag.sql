SELECT file_name, line_no, event_id, sent.discount_applied AS sent, discount_applied
FROM {{screened_feed}}

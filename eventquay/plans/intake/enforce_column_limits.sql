SELECT DISTINCT file_name, line_no, column_name, event_id,
       length(content)::INT AS char_count, char_limit
FROM {{screened_feed}},
     LATERAL (VALUES ('event_id', event_id, 50), ('user_id', user_id, 50),
                     ('product_id', product_id, 50), ('session_id', session_id, 50),
                     ('product_category', product_category, 50), ('event_type', event_type, 20),
                     ('device', device, 20), ('browser', browser, 20), ('location', location, 10),
                     ('metadata', metadata, NULL)) AS limits(column_name, content, char_limit)
WHERE length(content) > char_limit OR column_name = 'metadata' AND has_bad_metadata

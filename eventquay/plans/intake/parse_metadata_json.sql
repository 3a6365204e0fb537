SELECT file_name, line_no, event_id, metadata,
       CASE WHEN metadata IS NOT NULL AND NOT has_bad_metadata
            THEN {'device': device, 'browser': browser, 'location': location} END AS parsed
FROM {{screened_feed}}

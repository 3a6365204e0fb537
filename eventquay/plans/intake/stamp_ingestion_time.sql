SELECT file_name, line_no, event_id, landed_at FROM wire_events

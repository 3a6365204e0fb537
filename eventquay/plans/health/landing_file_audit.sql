SELECT file_name, count(line_no) AS lines_read,
       coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS bytes_read, size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'unlisted'
            WHEN lines_read = 0 AND size_bytes = 0 THEN 'empty'
            WHEN lines_read = 0 THEN 'unread'
            WHEN bytes_read < size_bytes THEN 'partial'
            WHEN bytes_read > size_bytes THEN 'shrunk'
            ELSE 'complete' END AS status
FROM landing_files FULL JOIN landing_lines USING (file_name)
GROUP BY file_name, size_bytes

SELECT file_name, line_no, line_text
FROM landing_lines ANTI JOIN {{landed_records}} USING (file_name, line_no)
WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*(\[[ \t\r\n]*\][ \t\r\n]*)?')

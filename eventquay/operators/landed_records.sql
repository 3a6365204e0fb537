-- Each record of the well-formed landed lines, as JSON.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS content FROM landing_lines
), listed AS (
    SELECT *, CASE json_type(content) WHEN 'OBJECT' THEN [content]
                                      WHEN 'ARRAY' THEN json_extract(content, '$[*]') END AS items
    FROM parsed
)
SELECT file_name, line_no, landed_at, unnest(items) AS record
FROM listed
WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])

WITH documents AS (
    SELECT event_id,
           CASE WHEN json_valid(metadata) AND regexp_matches(metadata, '^\s*\{')
                THEN metadata END AS doc
    FROM stored_events
)
SELECT event_id,
       doc IS NOT NULL AS is_object,
       if(json_type(doc, '$.campaign') = 'VARCHAR', doc ->> '$.campaign', NULL) AS campaign,
       if(json_type(doc, '$.search') = 'VARCHAR', doc ->> '$.search', NULL) AS search_text,
       if(json_type(doc, '$.app.version') = 'VARCHAR', doc ->> '$.app.version', NULL)
           AS app_version,
       if(json_type(doc, '$.app.build') LIKE '%BIGINT',
          TRY_CAST(doc ->> '$.app.build' AS INT), NULL) AS app_build,
       if(json_type(doc, '$.experiments') = 'ARRAY',
          json_array_length(doc, '$.experiments')::INT, NULL) AS experiment_count,
       if(json_type(doc, '$.experiments[0]') = 'VARCHAR', doc ->> '$.experiments[0]', NULL)
           AS first_experiment
FROM documents

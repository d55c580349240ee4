-- uses: json_lines
WITH entries AS (
    SELECT line_no,
           [if(json_type(doc, '$.' || name) = 'VARCHAR', nullif(doc ->> ('$.' || name), ''), NULL)
            FOR name IN ['action', 'entity', 'entity_key', 'performed_by', 'created_at']] AS texts,
           coalesce(json_extract(doc, '$.payload')::VARCHAR, 'null') AS payload,
           if(payload IN ('null', 'false', '""') OR try_cast(payload AS DOUBLE) = 0, '{}', payload)
               AS changes
    FROM json_lines
    WHERE folder = 'audit' AND doc IS NOT NULL
)
SELECT line_no, coalesce(upper(texts[1]), 'UNKNOWN') AS entry_type,
       coalesce(texts[2], 'UNKNOWN') AS entity_type, coalesce(texts[3], 'N/A') AS entity_id,
       coalesce(texts[4], 'system') AS user_email, changes,
       CASE changes[1] WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
                       WHEN 't' THEN 'boolean' ELSE 'number' END AS changes_kind,
       CASE WHEN texts[5] SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'
             AND texts[5] >= '0001' THEN try_cast(texts[5][:23] AS TIMESTAMP) END AS created_at
FROM entries

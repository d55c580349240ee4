-- uses: json_lines
WITH rules(shape, field, is_required, kinds) AS (VALUES
    ('suppliers', 'supplier_email', true, ['VARCHAR']),
    ('suppliers', 'supplier_name', true, ['VARCHAR']),
    ('suppliers', 'products_supplied', false, ['ARRAY']),
    ('statements', 'customer_email', true, ['VARCHAR']),
    ('statements', 'customer_name', true, ['VARCHAR']),
    ('statements', 'transactions', true, ['ARRAY']),
    ('transaction', 'transaction_id', true, ['VARCHAR']),
    ('transaction', 'date', true, ['instant']),
    ('transaction', 'products', true, ['ARRAY']),
    ('transaction', 'total', false, ['BIGINT', 'UBIGINT', 'DOUBLE']),
    ('audit', 'action', true, ['VARCHAR']),
    ('audit', 'entity', true, ['VARCHAR']),
    ('audit', 'entity_key', true, ['VARCHAR']),
    ('audit', 'performed_by', false, ['VARCHAR']),
    ('audit', 'created_at', true, ['instant']),
    ('audit', 'payload', false, ['OBJECT', 'ARRAY', 'VARCHAR', 'NULL'])
), elements AS (
    SELECT line_no, folder, 'transactions[' || (generate_subscripts(listed, 1) - 1) || ']' AS place,
           unnest(listed) AS doc
    FROM (SELECT *, json_extract(doc, '$.transactions[*]') AS listed FROM json_lines)
    WHERE folder = 'statements'
), objects AS (
    SELECT line_no, folder, folder AS shape, '' AS prefix, doc FROM json_lines WHERE doc IS NOT NULL
    UNION ALL SELECT line_no, folder, 'transaction', place || '.', doc
              FROM elements WHERE json_type(doc) = 'OBJECT'
), fields AS (
    SELECT *, json_type(doc, '$.' || field) AS kind, (doc ->> ('$.' || field)) AS content,
           coalesce(content SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'
                    AND content >= '0001' AND try_cast(content[:10] AS DATE) IS NOT NULL, false)
               AS is_instant
    FROM objects JOIN rules USING (shape)
)
SELECT line_no, prefix || field AS field_path, folder, if(kind IS NULL, 'missing', 'wrong_type')
    AS rule
FROM fields
WHERE CASE WHEN kind IS NULL THEN is_required WHEN kinds = ['instant'] THEN NOT is_instant
           ELSE NOT list_contains(kinds, kind) END
UNION ALL SELECT line_no, place, folder, 'wrong_type'
          FROM elements WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
UNION ALL SELECT line_no, '$', folder, 'not_object'
          FROM json_lines WHERE doc IS NULL AND folder IN ('suppliers', 'statements', 'audit')

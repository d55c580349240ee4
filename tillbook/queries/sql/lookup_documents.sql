-- uses: requests, first_documents
SELECT seq, entity, line_no IS NOT NULL AS is_found, line_no, holder_name, len(items) AS item_count
FROM requests
LEFT JOIN first_documents
    ON path_key = email AND folder = if(entity = 'supplier', 'suppliers', 'histories')
WHERE entity IN ('supplier', 'history') AND verb = 'get'

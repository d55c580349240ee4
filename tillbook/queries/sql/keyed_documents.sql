-- uses: json_lines
SELECT line_no, folder, doc,
       CASE WHEN json_type(doc, who || '_email') = 'VARCHAR' THEN doc ->> (who || '_email') END
           AS email,
       CASE WHEN json_type(doc, who || '_name') = 'VARCHAR' THEN doc ->> (who || '_name') END
           AS holder_name,
       json_extract(coalesce(doc -> array_path, '[]'), '$[*]') AS items,
       coalesce(email <> '' AND holder_name <> ''
                AND coalesce(json_type(doc, array_path), 'ARRAY') = 'ARRAY', false) AS is_valid
FROM json_lines
JOIN (VALUES ('suppliers', '$.supplier', '$.products_supplied'),
             ('histories', '$.customer', '$.product_history')) shapes(folder, who, array_path)
    USING (folder)

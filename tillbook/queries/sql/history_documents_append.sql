-- uses: keyed_documents
SELECT line_no,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN line_no > min(line_no) OVER (PARTITION BY email, is_valid) THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       if(is_valid, email, NULL) AS customer_email,
       if(is_valid, len(items), NULL)::INTEGER AS item_count
FROM keyed_documents
WHERE folder = 'histories'

-- uses: first_documents
SELECT email AS customer_email, holder_name AS customer_name, items
FROM first_documents
WHERE folder = 'histories'

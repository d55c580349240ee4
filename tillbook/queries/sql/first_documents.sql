-- uses: keyed_documents
SELECT DISTINCT ON (folder, email) * FROM keyed_documents WHERE email IS NOT NULL ORDER BY line_no

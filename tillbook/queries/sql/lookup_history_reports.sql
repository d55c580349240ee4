-- uses: requests, customer_history_report
SELECT seq, coalesce(transaction_no, 0) AS transaction_no, coalesce(item_no, 0) AS item_no,
       report.customer_email IS NOT NULL AS is_found, report.* EXCLUDE (transaction_no, item_no)
FROM requests LEFT JOIN customer_history_report report ON path_key = report.customer_email
WHERE entity = 'history' AND verb = 'get'

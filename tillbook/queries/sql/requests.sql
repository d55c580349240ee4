-- Each request once, with the patterns for blank text and for a well-formed email.
SELECT DISTINCT *, '[\t-\r\x{85}\pZ]*' AS blank,
       '[^@\t-\r\x{85}\pZ]+@[^@\t-\r\x{85}\pZ]+\.[^@\t-\r\x{85}\pZ]+' AS email_form
FROM api_requests

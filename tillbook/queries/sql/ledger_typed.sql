WITH trimmed AS (
    SELECT seq, trim(coalesce(COLUMNS(* EXCLUDE (seq)), ''), ' ' || chr(9)) FROM ledger_rows
), prefixes AS (
    SELECT * REPLACE (
        regexp_extract(unit_price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS unit_price,
        regexp_extract(total_line_value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AS total_line_value)
    FROM trimmed
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date >= '0001'
             THEN try_cast(sale_date AS DATE) END AS sale_date,
        try_cast(unit_price AS DECIMAL(18, 3)) AS unit_price,
        try_cast(regexp_extract(quantity, '^[+-]?\d+') AS INTEGER) AS quantity,
        try_cast(total_line_value AS DECIMAL(18, 3)) AS total_line_value)
    FROM prefixes
)
SELECT *,
       concat_ws(',',
           CASE WHEN sale_date IS NULL THEN 'sale_date' END,
           CASE WHEN unit_price IS NULL THEN 'unit_price' END,
           CASE WHEN quantity IS NULL THEN 'quantity' END,
           CASE WHEN total_line_value IS NULL THEN 'total_line_value' END) AS errors,
       errors = '' AS usable
FROM typed

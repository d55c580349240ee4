-- uses: table_figures
SELECT phase, table_name, CASE WHEN has_rows THEN row_count ELSE 0 END AS row_count, column_names
FROM (
    SELECT *, unnest(['created', 'filled', 'created_again', 'cleared']) AS phase,
           unnest([false, true, true, false]) AS has_rows
    FROM table_figures
)
JOIN (
    SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns GROUP BY table_name
) USING (table_name)

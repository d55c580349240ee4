-- uses: stream_sale_totals
SELECT transaction_id, line_count IS NOT NULL AS touched, old.total AS old_total,
       coalesce(new.total, old.total) AS total
FROM shop_sale old LEFT JOIN stream_sale_totals new USING (transaction_id)

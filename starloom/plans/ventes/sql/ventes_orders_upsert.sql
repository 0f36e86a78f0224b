WITH arrivals AS (
    SELECT row_no, t.id_commande, is_valid, if(landed_at < '2026-03-01', '', strftime(landed_at, '%Y-%m')) AS batch
    FROM typed_order_rows t JOIN raw_commandes USING (row_no)
), batches AS (
    SELECT batch, count(row_no) AS rows_in FROM (SELECT batch, row_no FROM arrivals UNION ALL SELECT '', NULL) GROUP BY 1
), states AS (
    SELECT b.batch, id_commande, arg_max_null(if(is_valid, row_no, NULL), row_no) AS row_after,
           arg_max_null(if(is_valid, row_no, NULL), row_no) FILTER (a.batch < b.batch) AS row_before
    FROM batches b JOIN arrivals a ON a.batch <= b.batch AND id_commande IS NOT NULL
    GROUP BY 1, 2
)
SELECT if(batch = '', 'backfill', batch) AS batch_name, rows_in, count(row_after) FILTER (row_before IS NULL) AS inserted,
       count(*) FILTER (row_before <> row_after) AS updated, count(row_before) FILTER (row_after IS NULL) AS deleted,
       count(row_after) AS table_rows
FROM batches LEFT JOIN states USING (batch)
GROUP BY batch, rows_in

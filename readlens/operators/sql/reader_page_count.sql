SELECT o.export_id, count(r.rank) AS n_readers,
       greatest(1, CAST(ceil(count(r.rank) / 38.0) AS BIGINT)) AS reader_pages,
       greatest(1, CAST(ceil(count(r.rank) / 38.0) AS BIGINT)) + 1 AS total_pages
FROM ok_exports o LEFT JOIN reader_list r USING (export_id)
GROUP BY o.export_id

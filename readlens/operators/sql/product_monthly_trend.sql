SELECT leaf_product, month, count(*) AS opens, count(DISTINCT export_id) AS exports
FROM opens WHERE leaf_product IS NOT NULL GROUP BY leaf_product, month

-- Per customer-product key pair of the edge collection: edges by relation, latest edge time.
SELECT regexp_extract(_from, '[^/]*$') AS customer_id, regexp_extract(_to, '[^/]*$') AS product_id,
       count(*) FILTER (WHERE relation = 'purchased') AS purchased,
       count(*) FILTER (WHERE relation = 'viewed') AS viewed,
       count(*) FILTER (WHERE relation = 'returned') AS returned,
       count(*) FILTER (WHERE relation IS NULL OR relation NOT IN ('purchased', 'viewed', 'returned')) AS other_edges,
       max(created_at) AS last_at
FROM customer_product_edge GROUP BY 1, 2

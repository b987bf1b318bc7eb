-- Edges with their endpoints as customer and product keys.
SELECT _key AS edge_key, regexp_extract(_from, '[^/]*$') AS customer_id, regexp_extract(_to, '[^/]*$') AS product_id,
       relation, created_at
FROM customer_product_edge

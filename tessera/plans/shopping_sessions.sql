-- Each customer's shopping sessions: interactions at most 24 hours apart, with how far they went.
WITH edges AS (
  SELECT string_split(_from, '/')[-1] AS customer_id, string_split(_to, '/')[-1] AS product_id, relation, created_at FROM customer_product_edge
),
marked AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) + INTERVAL 24 HOURS, TRUE) AS begins FROM edges
),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS session FROM marked
),
products AS (
  SELECT customer_id, session, product_id, min(created_at) AS first_at, max(created_at) AS last_at,
         min(created_at) FILTER (WHERE relation = 'viewed') AS viewed, max(created_at) FILTER (WHERE relation = 'purchased') AS purchased,
         max(created_at) FILTER (WHERE relation = 'returned') AS returned
  FROM numbered GROUP BY customer_id, session, product_id
)
SELECT customer_id, min(first_at) AS started_at, max(last_at) AS ended_at, count(viewed) AS viewed, count(purchased) AS purchased,
       count(returned) AS returned, count(*) FILTER (WHERE purchased >= viewed) AS viewed_then_purchased
FROM products GROUP BY customer_id, session

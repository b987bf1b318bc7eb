-- Products with their declared fields.
SELECT _key AS product_id, name AS product_name FROM retail_product

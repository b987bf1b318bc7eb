-- Customers with their declared fields.
SELECT _key AS customer_id, name AS customer_name FROM retail_customer

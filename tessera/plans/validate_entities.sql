-- Entity documents whose key or name would break or weaken matching.
WITH e AS (
  SELECT 'customer' AS entity, _key, name FROM retail_customer
  UNION ALL SELECT 'product', _key, name FROM retail_product
),
n AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(_key, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS num FROM e
)
SELECT entity, _key AS key, 'key_not_integer' AS problem FROM n WHERE num IS NULL
UNION ALL SELECT entity, _key, 'key_padded' FROM n WHERE num IS NOT NULL AND regexp_matches(_key, '^\s*[+-]?0[0-9]+\s*$')
UNION ALL SELECT entity, _key, 'name_null' FROM n WHERE name IS NULL
UNION ALL SELECT entity, _key, 'name_untrimmed' FROM n WHERE regexp_matches(name, '^\s|\s$')
UNION ALL SELECT entity, _key, 'name_long' FROM n WHERE length(name) > 200

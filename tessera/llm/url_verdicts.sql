-- Whether each page's URL is allowed: of the rules whose site holds the host and the start of the path, the longest.
WITH rules(site, verdict) AS (
  VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block')
),
rests AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
),
split AS (
  SELECT page_id, regexp_extract(rest, '^([^/?#]*)([^?#]*)', 2) AS path,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM rests
),
fitting AS (
  SELECT page_id, arg_max(site, length(site)) AS rule, arg_max(verdict, length(site)) AS verdict
  FROM split JOIN rules
    ON ends_with('.' || host, '.' || split_part(site, '/', 1)) AND starts_with(path, substr(site, strpos(site, '/')))
  GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM split LEFT JOIN fitting USING (page_id)

, keyed AS (
  SELECT trim(id) AS key, row_id, export_id, loaded_at, likesCount, likes_text
  FROM parsed WHERE regexp_full_match(trim(id), '\d+')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY loaded_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY key) AS versions
  FROM keyed
)
SELECT key AS id, row_id, export_id, loaded_at, versions, likesCount
FROM ranked WHERE rn = 1

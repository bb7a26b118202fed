, top AS (
  SELECT CAST(row_number() OVER (ORDER BY uses DESC, first_seen) AS INTEGER) AS rank, tag, uses
  FROM tag_uses ORDER BY uses DESC, first_seen LIMIT 5
)
SELECT * FROM top
UNION ALL
SELECT * FROM (VALUES (1, '#coffee', 0), (2, '#espresso', 0)) AS f(rank, tag, uses)
WHERE NOT EXISTS (SELECT 1 FROM top)

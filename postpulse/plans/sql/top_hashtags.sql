SELECT CAST(row_number() OVER (ORDER BY uses DESC, first_seen) AS INTEGER) AS rank, tag, uses
FROM tag_uses ORDER BY uses DESC, first_seen LIMIT 10

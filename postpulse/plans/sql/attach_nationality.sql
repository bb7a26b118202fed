SELECT ownerUsername, arg_min(nationality, row_id) AS nationality
FROM posts WHERE ownerUsername IS NOT NULL GROUP BY ownerUsername

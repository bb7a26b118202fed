SELECT (SELECT count(*) FROM raw) AS rows_loaded,
       (SELECT count(*) FROM posts) AS rows_processed,
       (SELECT count(DISTINCT ownerUsername) FROM raw) AS users_raw

-- standalone
late AS (
  SELECT * FROM post_feed
  WHERE "timestamp" IS NOT NULL AND received_at > "timestamp" + INTERVAL 24 HOUR
)
SELECT count(*) AS late_rows FROM late

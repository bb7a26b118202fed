-- standalone
timely AS (
  SELECT id, "timestamp",
    list_transform(list_filter(list_transform(coalesce(hashtags, CAST([] AS VARCHAR[])), lambda t: trim(t, '# ')),
                               lambda t: t IS NOT NULL AND length(t) > 0), lambda t: '#' || lower(t)) AS tags
  FROM post_feed
  WHERE "timestamp" IS NOT NULL AND received_at <= "timestamp" + INTERVAL 24 HOUR
), tagged AS (
  SELECT date_trunc('hour', "timestamp") AS window_start, unnest(list_distinct(tags)) AS tag, id FROM timely
)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, tag, count(DISTINCT id) AS posts
FROM tagged GROUP BY window_start, tag

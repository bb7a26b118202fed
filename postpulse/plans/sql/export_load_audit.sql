, per_file AS (
  SELECT export_id, count(*) AS rows_read,
    count(*) FILTER (WHERE likesCount > 0) AS rows_kept,
    count(*) FILTER (WHERE likes_text IS NOT NULL
      AND NOT regexp_full_match(regexp_replace(likes_text, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND NOT regexp_full_match(lower(regexp_replace(likes_text, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)')) AS bad_likes,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS bad_timestamp
  FROM parsed GROUP BY export_id
)
SELECT f.export_id, f.file_name, coalesce(list_contains(f.sheet_names, 'videos'), false) AS has_videos,
  coalesce(p.rows_read, 0) AS rows_read, coalesce(p.rows_kept, 0) AS rows_kept,
  coalesce(p.bad_likes, 0) AS bad_likes, coalesce(p.bad_timestamp, 0) AS bad_timestamp
FROM export_files f LEFT JOIN per_file p USING (export_id)

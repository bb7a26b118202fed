-- Raw posts, their parsed columns and the processed posts, as CTEs.
raw AS (
  SELECT row_id, export_id, sheet_row, id, ownerUsername, likesCount, commentsCount,
         videoPlayCount, videoViewCount, videoDuration, caption, hashtags, "timestamp",
         type, videoUrl, loaded_at
  FROM post_rows
  WHERE sheet = 'videos' AND export_id IN (SELECT export_id FROM export_files)
),
raw_trimmed AS (
  SELECT *,
    regexp_replace(likesCount, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_likes,
    regexp_replace(commentsCount, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_comments,
    regexp_replace(videoPlayCount, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_plays,
    regexp_replace(videoViewCount, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_views,
    regexp_replace(videoDuration, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_duration,
    trim("timestamp") AS t_ts,
    replace(replace(hashtags, '''', '"'), 'None', 'null') AS j_tags
  FROM raw
),
parsed AS (
  SELECT row_id, export_id, sheet_row, id, ownerUsername, caption, hashtags AS hashtags_text,
    type, videoUrl, loaded_at, likesCount AS likes_text, "timestamp" AS ts_text,
    CASE WHEN regexp_full_match(t_likes, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(t_likes AS DOUBLE)
         WHEN regexp_full_match(lower(t_likes), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(t_likes, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         ELSE 0.0 END AS likesCount,
    CASE WHEN regexp_full_match(t_comments, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(t_comments AS DOUBLE)
         WHEN regexp_full_match(lower(t_comments), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(t_comments, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         ELSE 0.0 END AS commentsCount,
    CASE WHEN regexp_full_match(t_plays, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(t_plays AS DOUBLE)
         WHEN regexp_full_match(lower(t_plays), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(t_plays, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         ELSE 0.0 END AS videoPlayCount,
    CASE WHEN regexp_full_match(t_views, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(t_views AS DOUBLE)
         WHEN regexp_full_match(lower(t_views), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(t_views, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         ELSE 0.0 END AS videoViewCount,
    CASE WHEN regexp_full_match(t_duration, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(t_duration AS DOUBLE)
         WHEN regexp_full_match(lower(t_duration), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(t_duration, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         ELSE 0.0 END AS videoDuration,
    CASE WHEN regexp_full_match(t_ts, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:?\d{2})?')
           THEN TRY_CAST(regexp_extract(t_ts, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) || ' '
                         || regexp_extract(t_ts, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)', 2) AS TIMESTAMP)
         WHEN regexp_full_match(t_ts, '\d+(\.\d+)?') AND CAST(t_ts AS DOUBLE) <= 2958465
           THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(CAST(t_ts AS DOUBLE) * 86400000000) AS BIGINT))
    END AS "timestamp",
    CASE WHEN hashtags IS NULL THEN CAST([] AS VARCHAR[])
         WHEN starts_with(hashtags, '[') AND json_valid('[' || j_tags || ']')
              AND json_array_length('[' || j_tags || ']') = 1
              AND json_type('[' || j_tags || ']', '$[0]') = 'ARRAY'
           THEN list_transform(
                  list_filter(CAST(json_extract('[' || j_tags || ']', '$[0]') AS JSON[]),
                              lambda e: json_type(e) = 'VARCHAR'),
                  lambda e: json_extract_string(e, '$'))
         ELSE regexp_extract_all(hashtags, '#([\p{L}\p{N}_]+)', 1)
    END AS raw_tags,
    CASE WHEN regexp_matches(coalesce(caption, '') || coalesce(hashtags, ''),
                             '[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]')
           OR list_bool_or(list_transform(
                ['#قهوه', '#اسپرسو', '#کافه', '#ایران', '#تهران', '#ایرانی', 'iran', 'tehran', 'persian', 'farsi', 'persia'],
                lambda k: contains(lower(coalesce(hashtags, '') || chr(1) || coalesce(caption, '') || chr(1) || coalesce(ownerUsername, '')), k)))
         THEN 'Iranian' ELSE 'International' END AS nationality
  FROM raw_trimmed
),
parsed_tags AS (
  SELECT *,
    list_transform(
      list_filter(list_transform(raw_tags, lambda t: trim(t, '# ')), lambda t: t IS NOT NULL AND length(t) > 0),
      lambda t: '#' || lower(t)) AS hashtags
  FROM parsed
),
posts AS (
  SELECT p.row_id, p.export_id, p.id, p.ownerUsername, p.likesCount, p.commentsCount,
         p.videoPlayCount, p.videoViewCount, p.videoDuration, p.caption, p.hashtags,
         p."timestamp", CAST(hour(p."timestamp") AS INTEGER) AS hour,
         dayname(p."timestamp") AS day_of_week, p.nationality, t.tier AS like_category,
         p.type, p.videoUrl
  FROM parsed_tags p
  LEFT JOIN like_tiers t ON p.likesCount >= t.min_likes AND p.likesCount < t.max_likes
  WHERE p.likesCount > 0
),
user_agg AS (
  SELECT ownerUsername,
    count(*) AS n_rows, count(id) AS n_with_id,
    avg(likesCount) AS mean_likes, coalesce(stddev_samp(likesCount), 0) AS sd_likes,
    min(likesCount) AS min_l, max(likesCount) AS max_l,
    avg(commentsCount) AS mean_comments, coalesce(stddev_samp(commentsCount), 0) AS sd_comments,
    avg(videoPlayCount) AS mean_plays, coalesce(stddev_samp(videoPlayCount), 0) AS sd_plays
  FROM posts WHERE ownerUsername IS NOT NULL GROUP BY ownerUsername
),
user_stats AS (
  SELECT ownerUsername, n_rows AS post_count,
    round_even(mean_likes * 100, 0) / 100 AS avg_likes,
    round_even(sd_likes * 100, 0) / 100 AS std_likes,
    round_even(max_l * 100, 0) / 100 AS max_likes,
    round_even(mean_comments * 100, 0) / 100 AS avg_comments,
    round_even(mean_plays * 100, 0) / 100 AS avg_plays
  FROM user_agg
),
user_stats_full AS (
  SELECT *,
    CASE WHEN avg_likes > 0 THEN std_likes / avg_likes ELSE 0 END AS likes_variation_coeff,
    CASE WHEN avg_likes > 0 THEN avg_comments / avg_likes ELSE 0 END AS avg_engagement_rate
  FROM user_stats
),
fraud_base AS (
  SELECT ownerUsername, n_with_id AS post_count,
    round_even(mean_likes * 100, 0) / 100 AS avg_likes,
    round_even(sd_likes * 100, 0) / 100 AS std_likes,
    round_even(min_l * 100, 0) / 100 AS min_likes,
    round_even(max_l * 100, 0) / 100 AS max_likes,
    round_even(mean_comments * 100, 0) / 100 AS avg_comments,
    round_even(sd_comments * 100, 0) / 100 AS std_comments,
    round_even(mean_plays * 100, 0) / 100 AS avg_plays,
    round_even(sd_plays * 100, 0) / 100 AS std_plays
  FROM user_agg
),
fraud AS (
  SELECT *, max_likes - min_likes AS like_spread,
    CASE WHEN avg_likes > 0 THEN std_likes / (avg_likes + 0.000001) ELSE 0 END AS consistency_score,
    CASE WHEN avg_plays > 0 THEN avg_likes / (avg_plays + 0.000001) ELSE 0 END AS like_to_play_ratio,
    CASE WHEN avg_likes > 0 THEN avg_plays / (avg_likes + 0.000001) ELSE 0 END AS play_to_like_ratio,
    CASE WHEN avg_plays > 0 THEN avg_comments / (avg_plays + 0.000001) ELSE 0 END AS comment_to_play_ratio
  FROM fraud_base
),
fraud_flags AS (
  SELECT *,
    coalesce(consistency_score < 0.1 AND post_count > 5 AND avg_likes > 100, false) AS f_consistent,
    coalesce(like_to_play_ratio > 2 AND avg_likes > 100, false) AS f_like,
    coalesce(play_to_like_ratio > 50 AND avg_plays > 1000, false) AS f_view,
    coalesce(avg_likes > 0 AND like_spread > 10 * avg_likes, false) AS f_spike,
    coalesce(comment_to_play_ratio > 0.5 AND avg_comments > 20, false) AS f_comment
  FROM fraud
),
tag_uses AS (
  SELECT tag, count(*) AS uses, min(row_id * 100000 + pos) AS first_seen
  FROM (SELECT row_id, unnest(hashtags) AS tag, unnest(generate_series(1, len(hashtags))) AS pos FROM posts)
  GROUP BY tag
),
hours AS (
  SELECT ownerUsername, hour, count(*) AS c FROM posts
  WHERE ownerUsername IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
),
modal AS (
  SELECT ownerUsername, arg_min(hour, struct_pack(neg := -c, h := hour)) AS modal_hour
  FROM hours GROUP BY ownerUsername
),
hashtag_basket AS (
  SELECT row_id AS bid, list_sort(list_append(list_distinct(hashtags),
    CASE WHEN likesCount > 5000 THEN 'viral_performance' ELSE 'normal_performance' END)) AS items
  FROM posts WHERE len(hashtags) > 0
),
user_basket AS (
  SELECT a.ownerUsername AS bid, list_sort(list_filter([
      CASE WHEN a.n_rows >= 50 THEN 'high_activity' WHEN a.n_rows >= 20 THEN 'medium_activity' ELSE 'low_activity' END,
      CASE WHEN a.mean_likes >= 5000 THEN 'high_engagement' WHEN a.mean_likes >= 1000 THEN 'medium_engagement' ELSE 'low_engagement' END,
      CASE WHEN m.modal_hour IS NULL THEN NULL
           WHEN m.modal_hour >= 6 AND m.modal_hour < 12 THEN 'morning_poster'
           WHEN m.modal_hour >= 12 AND m.modal_hour < 18 THEN 'afternoon_poster'
           WHEN m.modal_hour >= 18 AND m.modal_hour < 24 THEN 'evening_poster'
           ELSE 'night_poster' END], lambda x: x IS NOT NULL)) AS items
  FROM user_agg a LEFT JOIN modal m USING (ownerUsername)
),
temporal_basket AS (
  SELECT row_id AS bid, list_sort(list_filter([
      'day_' || day_of_week,
      CASE WHEN hour >= 6 AND hour < 12 THEN 'morning' WHEN hour >= 12 AND hour < 18 THEN 'afternoon'
           WHEN hour >= 18 AND hour < 24 THEN 'evening' ELSE 'night' END || '_post',
      CASE WHEN likesCount > 5000 THEN 'high_performance_post' ELSE 'normal_performance_post' END,
      'type_' || type], lambda x: x IS NOT NULL)) AS items
  FROM posts WHERE "timestamp" IS NOT NULL
)

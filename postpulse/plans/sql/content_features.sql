SELECT row_id, CAST(length(coalesce(caption, '')) AS INTEGER) AS caption_length,
       CAST(len(hashtags) AS INTEGER) AS hashtag_count
FROM posts

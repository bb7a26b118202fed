SELECT row_id, export_id, sheet_row, id, ownerUsername, likesCount, commentsCount,
       videoPlayCount, videoViewCount, videoDuration, caption, hashtags, "timestamp", type, videoUrl
FROM raw

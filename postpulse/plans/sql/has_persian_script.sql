SELECT row_id,
  coalesce(regexp_matches(caption, '[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]'), false) AS caption_persian,
  coalesce(regexp_matches(hashtags, '[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]'), false) AS hashtags_persian,
  coalesce(regexp_matches(ownerUsername, '[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]'), false) AS username_persian
FROM raw

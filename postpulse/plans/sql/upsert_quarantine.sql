SELECT row_id, export_id, id, loaded_at FROM parsed
WHERE id IS NULL OR NOT regexp_full_match(trim(id), '\d+')

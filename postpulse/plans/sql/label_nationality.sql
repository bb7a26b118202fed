SELECT row_id, nationality FROM parsed

SELECT a.ownerUsername, CAST(m.modal_hour AS INTEGER) AS modal_hour
FROM user_agg a LEFT JOIN modal m USING (ownerUsername)

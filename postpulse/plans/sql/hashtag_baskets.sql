SELECT bid AS row_id, items FROM hashtag_basket

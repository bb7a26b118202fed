SELECT bid AS ownerUsername, items FROM user_basket

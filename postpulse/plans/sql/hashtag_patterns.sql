{itemsets:hp:hashtag_basket}
SELECT * FROM hp

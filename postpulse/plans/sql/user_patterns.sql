{itemsets:up:user_basket}
SELECT * FROM up

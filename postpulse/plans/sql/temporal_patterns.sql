{itemsets:tp:temporal_basket}
SELECT * FROM tp

{itemsets:hp:hashtag_basket}
{itemsets:up:user_basket}
{itemsets:tp:temporal_basket}
, fam AS (
  SELECT 'hashtags' AS family, itemset, support, count, size FROM hp
  UNION ALL SELECT 'users', itemset, support, count, size FROM up
  UNION ALL SELECT 'temporal', itemset, support, count, size FROM tp
)
SELECT family, size,
  CAST(row_number() OVER (PARTITION BY family, size ORDER BY support DESC, itemset) AS INTEGER) AS rank,
  itemset, round_even(support * 10000, 0) / 10000 AS support, count
FROM fam

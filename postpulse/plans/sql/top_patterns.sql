{itemsets:hp:hashtag_basket}
{itemsets:up:user_basket}
{itemsets:tp:temporal_basket}
, fam AS (
  SELECT 'hashtags' AS family, itemset, support, count, size FROM hp
  UNION ALL SELECT 'users', itemset, support, count, size FROM up
  UNION ALL SELECT 'temporal', itemset, support, count, size FROM tp
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY family ORDER BY support DESC, size, itemset) AS INTEGER) AS rank FROM fam
)
SELECT family, rank, itemset, support, count, size FROM ranked WHERE rank <= 5

{itemsets:hp:hashtag_basket}
, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY size ORDER BY support DESC, itemset) AS INTEGER) AS rank FROM hp
)
SELECT size, rank, itemset, 100 * support AS support_pct, count FROM ranked WHERE rank <= 10

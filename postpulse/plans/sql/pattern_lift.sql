{itemsets:hp:hashtag_basket}
, rules AS (
  SELECT itemset, items, size, count, support, unnest(items) AS consequent FROM hp WHERE size >= 2
), with_antecedent AS (
  SELECT *, list_filter(items, lambda i: i <> consequent) AS antecedent_items FROM rules
)
SELECT array_to_string(r.antecedent_items, ' + ') AS antecedent, r.consequent, r.itemset, r.size,
  r.count, r.support, r.count / a.count AS confidence, (r.count / a.count) / s.support AS lift
FROM with_antecedent r
JOIN hp a ON a.items = r.antecedent_items
JOIN hp s ON s.size = 1 AND s.items[1] = r.consequent

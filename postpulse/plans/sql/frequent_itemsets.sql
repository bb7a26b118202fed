-- Frequent itemsets of the baskets in CTE {baskets} (columns bid, items):
-- every subset of a basket's frequent items is built by extending it with a
-- greater item, then counted.
{p}_b AS (SELECT bid, list_distinct(items) AS items FROM {baskets}),
{p}_n AS (SELECT count(*) AS n, greatest(1, floor(0.08 * count(*))) AS m FROM {p}_b),
{p}_e AS (SELECT bid, unnest(items) AS item FROM {p}_b),
{p}_f AS (SELECT item FROM {p}_e GROUP BY item HAVING count(*) >= (SELECT m FROM {p}_n)),
{p}_fe AS (SELECT {p}_e.bid, {p}_e.item FROM {p}_e JOIN {p}_f USING (item)),
{p}_sub AS (
  SELECT bid, [item] AS items, item AS last FROM {p}_fe
  UNION ALL
  SELECT s.bid, list_append(s.items, e.item), e.item
  FROM {p}_sub s JOIN {p}_fe e ON e.bid = s.bid AND e.item > s.last
  WHERE len(s.items) < 7
),
{p}_cnt AS (SELECT items, count(*) AS c FROM {p}_sub GROUP BY items HAVING count(*) >= (SELECT m FROM {p}_n)),
{p} AS (
  SELECT array_to_string(items, ' + ') AS itemset, items, c / n AS support, c AS count,
         CAST(len(items) AS INTEGER) AS size
  FROM {p}_cnt, {p}_n
)

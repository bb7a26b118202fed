, brand_basket AS (
  SELECT l.l_orderkey AS bid, list(DISTINCT p.p_brand) AS items
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE p.p_brand IS NOT NULL GROUP BY l.l_orderkey
)
{itemsets:bp:brand_basket}
SELECT * FROM bp

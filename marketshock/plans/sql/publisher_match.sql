WITH names AS (
  SELECT publisher FROM title_sales UNION SELECT publisher FROM game_events
), pieces AS (
  SELECT DISTINCT publisher, substr(padded, unnest(range(1, length(padded) - 1)), 3) AS piece
  FROM (SELECT publisher, '  ' || lower(trim(publisher, E' \t\r\n')) || ' ' AS padded FROM names WHERE publisher IS NOT NULL)
), listed AS (
  SELECT DISTINCT symbol, publisher, substr(padded, unnest(range(1, length(padded) - 1)), 3) AS piece
  FROM (SELECT symbol, publisher, '  ' || lower(trim(publisher, E' \t\r\n')) || ' ' AS padded
        FROM listings WHERE kind = 'stock' AND publisher IS NOT NULL)
), shared AS (
  SELECT p.publisher, l.symbol, l.publisher AS listed_publisher, count(*) AS n
  FROM pieces p JOIN listed l USING (piece) GROUP BY ALL
), scored AS (
  SELECT s.publisher, symbol, listed_publisher, n / (a.n_own + b.n_own - n) AS similarity
  FROM shared s JOIN (SELECT publisher, count(*) AS n_own FROM pieces GROUP BY 1) a USING (publisher)
  JOIN (SELECT symbol, count(*) AS n_own FROM listed GROUP BY 1) b USING (symbol)
), best AS (
  SELECT * FROM scored WHERE similarity >= 0.45
  QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY similarity DESC, symbol) = 1
)
SELECT n.publisher, symbol, listed_publisher, similarity
FROM names n LEFT JOIN best USING (publisher) WHERE n.publisher IS NOT NULL

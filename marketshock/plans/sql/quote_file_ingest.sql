-- uses: quote_file_lines
SELECT ticker, date, adj_close FROM (
  SELECT ticker, date, adj_close,
         row_number() OVER (PARTITION BY ticker, date ORDER BY adj_close IS NULL, line_no) AS rn
  FROM quote_file_lines WHERE status = 'ok'
) WHERE rn = 1

-- uses:
-- Every quote-file line with its parsed date and value and a status tag.
WITH t AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt
  FROM quote_lines
), s AS (
  SELECT *, instr(txt, ',') AS comma FROM t
), p AS (
  SELECT *,
         CASE WHEN comma > 0 THEN substr(txt, 1, comma - 1) ELSE txt END AS lft,
         regexp_replace(CASE WHEN comma > 0 THEN substr(txt, comma + 1) ELSE '' END,
                        '^\s+|\s+$', '', 'g') AS rgt
  FROM s
), v AS (
  SELECT *,
         CASE WHEN regexp_matches(lft, '^(\d{4})-(\d{2})-(\d{2})$')
              THEN try_cast(lft AS DATE) END AS d,
         rgt = '' OR rgt = 'null' AS value_missing,
         CASE WHEN regexp_matches(rgt, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(rgt AS DOUBLE) END AS val
  FROM p
)
SELECT file_name, line_no, line,
       regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '_daily\.csv$', '') AS ticker,
       d AS date,
       val AS adj_close,
       CASE WHEN line_no <= 3 THEN 'preamble'
            WHEN txt = '' THEN 'empty'
            WHEN d IS NULL THEN 'malformed'
            WHEN NOT value_missing AND val IS NULL THEN 'malformed'
            ELSE 'ok' END AS status
FROM v

-- uses:
WITH c AS (
  SELECT
    count_if(event_id IS NULL OR event_id IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS event_id,
    count_if(event_date IS NULL OR event_date IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS event_date,
    count_if(publisher IS NULL OR publisher IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS publisher,
    count_if(ticker IS NULL OR ticker IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS ticker,
    count_if(studio IS NULL OR studio IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS studio,
    count_if(is_flagship_studio IS NULL OR is_flagship_studio IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS is_flagship_studio,
    count_if(game IS NULL OR game IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS game,
    count_if(franchise IS NULL OR franchise IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS franchise,
    count_if(event_type IS NULL OR event_type IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS event_type,
    count_if(sentiment IS NULL OR sentiment IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS sentiment,
    count_if(impact_expectation_manual IS NULL OR impact_expectation_manual IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS impact_expectation_manual,
    count_if(source_url IS NULL OR source_url IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS source_url,
    count_if(notes IS NULL OR notes IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')) AS notes,
    count_if(recorded_at IS NULL) AS recorded_at
  FROM game_events
), l AS (
  UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing FROM l
UNION ALL SELECT '_total', CAST(sum(n_missing) AS BIGINT) FROM l

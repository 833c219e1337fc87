-- The threshold after all valid threshold requests, and how many were valid.
WITH r AS (
  SELECT DISTINCT seq, trim(args.threshold) AS v FROM change_request WHERE kind = 'set_threshold'
), ok AS (
  SELECT seq, TRY_CAST(v AS DECIMAL(38, 10)) AS n FROM r
  WHERE regexp_matches(v, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND TRY_CAST(v AS DECIMAL(38, 10)) BETWEEN 0 AND 100
)
SELECT coalesce((SELECT CAST(CAST(n AS DECIMAL(5, 2)) AS DOUBLE) FROM ok ORDER BY seq DESC LIMIT 1), 80.0) AS threshold,
       (SELECT count(*) FROM ok) AS changes

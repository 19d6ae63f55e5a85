-- Identifier of every current .json file: the last path segment without its
-- final extension (leading dots do not start an extension).
WITH current_files AS (
  SELECT path
  FROM (
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS version_rank
    FROM match_files
  ) AS ranked
  WHERE version_rank = 1
)
SELECT path,
       regexp_replace(regexp_extract(path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1') AS match_id
FROM current_files
WHERE suffix(path, '.json')

-- The current version of every stored path: its row with the greatest
-- modified_at (rows equal in path and modified_at are identical copies).
SELECT path, modified_at, length, content
FROM (
  SELECT path, modified_at, length, content,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS version_rank
  FROM match_files
) AS ranked
WHERE version_rank = 1

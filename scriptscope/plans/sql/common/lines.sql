-- Current lines: per id the valid row with the latest ingested_at, with its version count.
SELECT * EXCLUDE (rn) FROM (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn,
           count(DISTINCT ingested_at) OVER (PARTITION BY id) AS versions
    FROM script_lines
    WHERE id IS NOT NULL AND ingested_at IS NOT NULL AND season >= 1 AND episode >= 1
) WHERE rn = 1

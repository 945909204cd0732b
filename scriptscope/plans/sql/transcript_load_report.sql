-- uses: lines
SELECT (SELECT count(*) FROM script_lines)::BIGINT AS raw_rows,
       (SELECT sum(c - 1) FROM (SELECT count(*) AS c FROM script_lines GROUP BY id, ingested_at))::BIGINT AS replayed_rows,
       (SELECT count(*) FROM (SELECT id FROM script_lines WHERE id IS NOT NULL GROUP BY id
                              HAVING count(DISTINCT ingested_at) >= 2))::BIGINT AS corrected_ids,
       (SELECT count(*) FROM script_lines
        WHERE NOT coalesce(id IS NOT NULL AND ingested_at IS NOT NULL AND season >= 1 AND episode >= 1, false))::BIGINT AS invalid_rows,
       (SELECT count(*) FROM lines)::BIGINT AS current_lines,
       (SELECT count(*) FROM lines WHERE character IS NULL)::BIGINT AS null_labels,
       (SELECT count(*) FROM lines WHERE text IS NULL)::BIGINT AS null_texts

-- uses: lines
SELECT id, row_number() OVER (ORDER BY id)::BIGINT AS line_number FROM lines

-- uses: resolved
SELECT id, piece, squished, resolved, matched FROM resolved

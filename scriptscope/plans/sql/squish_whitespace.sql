-- uses: cleaned
SELECT id, piece, stripped, squished FROM cleaned

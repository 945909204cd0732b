-- uses: lines
SELECT id, character, lower(character) AS folded FROM lines

-- uses: writers
SELECT season, episode, writer, n FROM writers

-- uses: word_pairs
SELECT season, episode, writer, word, n FROM word_pairs

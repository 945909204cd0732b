-- uses: word_pairs
SELECT writer, word, sum(n)::BIGINT AS n FROM word_pairs GROUP BY writer, word

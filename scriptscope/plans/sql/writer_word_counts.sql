-- uses: writer_word_n
SELECT writer, word, n FROM writer_word_n

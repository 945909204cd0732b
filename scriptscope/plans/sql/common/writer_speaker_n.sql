-- uses: credit_writers
SELECT writer, clean_speaker, sum(copies)::BIGINT AS n FROM credit_writers GROUP BY writer, clean_speaker

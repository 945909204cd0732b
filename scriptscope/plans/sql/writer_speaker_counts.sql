-- uses: writer_speaker_n
SELECT writer, clean_speaker, n FROM writer_speaker_n

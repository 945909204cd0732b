-- uses: credits
SELECT * FROM credits WHERE clean_speaker <> ''

-- uses: named
SELECT clean_speaker, count(*)::BIGINT AS n FROM named GROUP BY clean_speaker

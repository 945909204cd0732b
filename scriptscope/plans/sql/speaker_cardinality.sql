-- uses: lines, credits, named
SELECT (SELECT count(DISTINCT character) FROM lines)::BIGINT AS raw_labels,
       (SELECT count(DISTINCT clean_speaker) FROM named)::BIGINT AS named_speakers,
       (SELECT count(*) FROM credits)::BIGINT AS credits,
       (SELECT count(*) FROM lines)::BIGINT AS lines

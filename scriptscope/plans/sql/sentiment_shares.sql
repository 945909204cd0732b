-- uses: profile
SELECT clean_speaker, perc_positive, perc_negative, perc_neutral FROM profile

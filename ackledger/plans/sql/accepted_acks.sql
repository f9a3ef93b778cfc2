-- uses: labelled_acks
SELECT * FROM labelled_acks WHERE is_accepted

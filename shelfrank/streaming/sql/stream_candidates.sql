-- uses: event_candidates
SELECT * FROM event_candidates

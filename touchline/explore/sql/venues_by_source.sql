SELECT * FROM venue_candidates

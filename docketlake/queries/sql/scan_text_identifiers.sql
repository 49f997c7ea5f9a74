SELECT * FROM ${content_matches}

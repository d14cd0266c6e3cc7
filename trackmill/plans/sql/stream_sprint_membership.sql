-- However the documents arrive, the stream ends up with the intervals of one batch load.
SELECT * FROM sprint_membership

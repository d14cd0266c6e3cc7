-- However the documents arrive, the stream ends up with the changes of one batch load.
SELECT * FROM load_field_changes

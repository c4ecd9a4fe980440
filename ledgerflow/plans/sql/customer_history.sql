SELECT * FROM history_ref

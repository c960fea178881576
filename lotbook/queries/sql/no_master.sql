-- A master that does not exist yet.
SELECT * FROM securities WHERE false

-- The master before a refresh.
SELECT * FROM securities

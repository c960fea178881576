-- uses: listed_ids
SELECT * FROM listed_ids

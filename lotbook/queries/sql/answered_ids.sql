-- Every id that has a response.
SELECT DISTINCT requested_id FROM chart_payloads

-- Stored rows of the state day of the run on 2025-03-02.
SELECT * FROM rating_state WHERE date = DATE '2025-02-28'

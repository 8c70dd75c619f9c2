-- What cleaning reads. A query that cleans other rows has its own version of this view.
SELECT * FROM flights_raw

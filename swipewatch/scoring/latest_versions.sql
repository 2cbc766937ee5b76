-- The row of each transaction id in the day-bucketed table that is the latest and was filed last.
SELECT DISTINCT ON (transaction_id) * FROM transactions_by_time ORDER BY timestamp DESC, date_bucket DESC

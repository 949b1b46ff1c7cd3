-- Streaming every raw row in any batches ends with exactly the batch load.
SELECT * FROM records

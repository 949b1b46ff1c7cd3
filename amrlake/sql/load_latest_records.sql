SELECT * FROM latest_records

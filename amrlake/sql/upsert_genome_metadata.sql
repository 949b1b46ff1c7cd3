SELECT * FROM latest_meta

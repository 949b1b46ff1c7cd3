-- After merging every day, the table holds each id's latest version when it is a laboratory row.
SELECT * FROM latest_records

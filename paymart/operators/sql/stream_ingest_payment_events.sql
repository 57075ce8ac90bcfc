-- needs: ingest_raw_batch
SELECT * FROM ingest_raw_batch

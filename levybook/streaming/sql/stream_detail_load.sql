-- The detail table once the log is used up.
-- uses: backfill_detail
SELECT * FROM backfill_detail

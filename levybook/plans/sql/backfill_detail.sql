-- The detail table of every business date.
-- uses: classified_receipts
SELECT * EXCLUDE (category) FROM classified_receipts

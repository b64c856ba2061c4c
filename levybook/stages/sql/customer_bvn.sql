-- Each customer's greatest verification number, without and with the word NULL.
-- uses: bvn_rows
SELECT customer_id, max(bvn) FILTER (lower(bvn) <> 'null') AS strict_bvn, max(bvn) AS lenient_bvn
FROM bvn_rows
WHERE customer_id IS NOT NULL AND bvn IS NOT NULL
GROUP BY ALL

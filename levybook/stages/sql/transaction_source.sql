-- Whether each levied transaction debits an interbank account.
-- uses: original_legs, interbank_patterns
SELECT
    run_date, bank_id, tran_date, tran_id,
    if(count(pattern) > 0, 'INTERBANK', 'OTHERS') AS source
FROM original_legs
LEFT JOIN interbank_patterns ON foracid LIKE pattern
WHERE part_tran_type = 'D'
GROUP BY ALL

-- The daily inflow and outflow of each interbank account.
-- uses: live_legs, core_accounts, interbank_patterns
SELECT
    acid, tran_date, foracid,
    count(*) FILTER (part_tran_type = 'D') AS inflow_legs,
    count(*) FILTER (part_tran_type = 'C') AS outflow_legs,
    CAST(sum(if(part_tran_type = 'D', tran_amt, 0)) AS DECIMAL(28, 2)) AS inflow,
    CAST(sum(if(part_tran_type = 'C', tran_amt, 0)) AS DECIMAL(28, 2)) AS outflow,
    CAST(inflow - outflow AS DECIMAL(28, 2)) AS net
FROM live_legs
JOIN (FROM core_accounts SEMI JOIN interbank_patterns ON foracid LIKE pattern) USING (acid)
WHERE part_tran_type IN ('C', 'D')
GROUP BY acid, tran_date, foracid

-- The detail row of every levied receipt, with its category.
-- uses: original_legs, origin_links, local_accounts, customer_bvn
-- uses: sender_profiles, transaction_source
WITH credits AS (
    SELECT *, pstd_user_id = 'CDCI' AND upper(tran_particular[:3]) IN ('WEB', 'POS') AS by_card
    FROM original_legs
    SEMI JOIN origin_links USING (run_date, foracid, tran_date, tran_id, part_tran_srl_num)
    WHERE part_tran_type = 'C'
)
SELECT
    run_date AS week_date,
    receiver.account_no AS receiving_bank_account_number,
    receiver.account_name AS receiving_bank_account_name,
    lenient_bvn AS receiving_bvn,
    if(sender.customer_id <> 'D000', sender.foracid, NULL) AS sender_account_number,
    sender.account_name AS sender_account_name,
    if(sender.customer_id <> 'D000', sender.bvn, NULL) AS sender_bvn,
    if(by_card, 1, if(pstd_user_id = 'CDCI', 3, 2)) AS payment_type,
    tran_date AS date_of_transaction,
    tran_amt AS amount,
    if(currency <> 'NGN', 3, if(receiver.account_type = 'SBA', 2, 1)) AS account_type,
    3 AS account_class,
    country,
    le_book,
    tran_id,
    part_tran_srl_num,
    if(tran_type = 'C', 'CASH', if(by_card, 'WEB', replace(source, 'OTHERS', 'INTRABANK')))
        AS category
FROM credits
JOIN sender_profiles AS sender USING (run_date, tran_date, tran_id)
JOIN transaction_source USING (run_date, tran_date, tran_id)
JOIN local_accounts AS receiver ON receiver.account_no = credits.foracid
LEFT JOIN customer_bvn ON customer_bvn.customer_id = receiver.customer_id
WHERE receiver.account_type IN ('CAA', 'ODA', 'SBA')

-- The detail rows that are too small or that the receiver paid itself.
-- uses: backfill_detail, local_accounts, sender_profiles
SELECT
    week_date, receiving_bank_account_number, date_of_transaction, detail.tran_id,
    part_tran_srl_num, amount, receiver.customer_id,
    if(amount < 10000, 'BELOW_THRESHOLD', 'OWN_TRANSFER') AS reason
FROM backfill_detail AS detail
JOIN local_accounts AS receiver ON account_no = receiving_bank_account_number
JOIN sender_profiles AS sender
    ON run_date = week_date AND tran_date = date_of_transaction AND sender.tran_id = detail.tran_id
WHERE amount < 10000 OR (receiver.customer_id = sender.customer_id AND sender.customer_id <> 'D000')

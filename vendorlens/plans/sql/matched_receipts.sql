SELECT * FROM matched_receipts

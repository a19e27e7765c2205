SELECT * FROM dock_receipts

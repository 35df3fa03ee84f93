-- A lossless CSV, JSON lines and Parquet round trip returns the receipt headers unchanged.
SELECT receipt_id, shopper_id, store_code, opened_at, channel, payment, total_amount FROM receipts

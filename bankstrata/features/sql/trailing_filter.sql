SELECT * FROM $transactions WHERE transaction_date >= '2025-04-02'

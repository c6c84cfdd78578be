SELECT month_year,
       $active_accounts AS total_active_accounts,
       coalesce(new_accounts_opened, 0) AS new_accounts_opened,
       coalesce(total_transaction_volume, 0) AS total_transaction_volume,
       coalesce(avg_transaction_value, 0) AS avg_transaction_value,
       coalesce(top_merchant_category, 'unknown') AS top_merchant_category,
       coalesce(total_credits, 0) AS total_credits,
       coalesce(total_debits, 0) AS total_debits,
       coalesce(avg_credit_utilisation, 0) AS avg_credit_utilisation,
       coalesce(flagged_customers_count, 0) AS flagged_customers_count
FROM $month_spine
LEFT JOIN $accounts_opened USING (month_year)
LEFT JOIN $transaction_volume USING (month_year)
LEFT JOIN $top_category USING (month_year)
LEFT JOIN $credits_debits USING (month_year)
LEFT JOIN $monthly_utilisation USING (month_year)
LEFT JOIN $flagged_customers USING (month_year)
ORDER BY month_year

SELECT month_year FROM $accounts_opened
UNION SELECT month_year FROM $month_bucket
UNION SELECT month_year FROM $flagged_customers
UNION SELECT month_year FROM $summaries

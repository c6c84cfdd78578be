SELECT month_year,
       sum(total_credits::DECIMAL(24, 6))::DOUBLE AS total_credits,
       sum(total_debits::DECIMAL(24, 6))::DOUBLE AS total_debits
FROM $summaries
GROUP BY month_year

SELECT coalesce(strftime(open_date, '%Y-%m'), 'NaT') AS month_year, count(*) AS new_accounts_opened
FROM $accounts
GROUP BY ALL

-- One summary per account and real month, with months numbered consecutively.
SELECT *, try_cast(left(month_year, 4) AS INT) * 12 + try_cast(right(month_year, 2) AS INT) AS n,
       count(*) OVER (PARTITION BY account_id, month_year) AS issued
FROM $summaries
WHERE regexp_full_match(month_year, '\d{4}-(0[1-9]|1[0-2])') AND month_year >= '0001'
QUALIFY summary_id = max(summary_id) OVER (PARTITION BY account_id, month_year)

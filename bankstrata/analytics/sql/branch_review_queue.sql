WITH holdings AS (
    SELECT branch_code, customer_id,
           round(sum(balance::DECIMAL(24, 6)), 2)::DOUBLE AS branch_balance
    FROM $accounts WHERE customer_id <> 'unknown' GROUP BY ALL
)
SELECT branch_code,
       row_number() OVER (PARTITION BY branch_code
                          ORDER BY max_open_severity DESC, branch_balance DESC, customer_id)::INT
           AS queue_position,
       customer_id, open_flags, max_open_severity, branch_balance
FROM holdings JOIN $stream_open_flags USING (customer_id)
QUALIFY queue_position <= 20

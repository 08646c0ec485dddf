SELECT payment_method,
       profile_id,
       sha256('2024-01-15|' || profile_id) AS ticket,
       sum(if(summary_date <= DATE '2024-01-15',
              coalesce(deposit_amt, 0)::DECIMAL(28, 2) - coalesce(withdrawal_amt, 0),
              0))::DECIMAL(28, 2) AS closing_balance,
       count(*) OVER (PARTITION BY payment_method) AS population_cnt,
       population_cnt / least(population_cnt, 25) AS weight
FROM cashier
WHERE profile_id IS NOT NULL
GROUP BY payment_method, profile_id
QUALIFY row_number() OVER (PARTITION BY payment_method ORDER BY ticket) <= 25

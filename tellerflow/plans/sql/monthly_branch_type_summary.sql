-- Successful value and fraud count per month and branch type.  Transactions are
-- summed per branch first, so a busy branch meets the branches table once a month.
WITH by_branch AS (
  SELECT int(date_id DIV 10000)     AS year,
         int(date_id DIV 100 % 100) AS month,
         branch_id,
         sum(amount) FILTER (WHERE status = 'SUCCESS') AS tx_value,
         count_if(is_fraud)         AS fraud_count
  FROM {fact_transaction}
  WHERE branch_id IS NOT NULL
  GROUP BY ALL
)
SELECT f.year,
       f.month,
       b.branch_type,
       CAST(sum(f.tx_value) AS DECIMAL(25,2)) AS tx_value,
       sum(f.fraud_count)                     AS fraud_count
FROM by_branch f
JOIN {dim_branches} b ON f.branch_id = b.branch_id
GROUP BY f.year, f.month, b.branch_type

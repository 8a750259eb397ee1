-- Closes a month (:month as yyyymm; NULL: the latest one with transactions): what every branch
-- booked in it.  A transaction of a branch that the warehouse does not know stops the close.
BEGIN
  DECLARE closing INT;
  DECLARE unknown BIGINT;

  SET closing = coalesce(CAST(:month AS INT), (SELECT int(max(date_id) DIV 100) FROM {fact_transaction}));

  SET unknown = (
    SELECT count(*)
    FROM {fact_transaction} f
    LEFT ANTI JOIN {dim_branches} b ON f.branch_id = b.branch_id
    WHERE f.branch_id IS NOT NULL AND f.date_id BETWEEN closing * 100 AND closing * 100 + 99);
  IF unknown > 0 THEN
    SELECT raise_error(concat('month ', closing, ': ', unknown, ' transactions of unknown branches'));
  END IF;

  WITH booked AS (
    SELECT branch_id,
           count_if(status = 'SUCCESS')                  AS tx_count,
           sum(amount) FILTER (WHERE status = 'SUCCESS') AS tx_value,
           count_if(status = 'FAILED')                   AS failed_count,
           count_if(is_fraud)                            AS fraud_count
    FROM {fact_transaction}
    WHERE date_id BETWEEN closing * 100 AND closing * 100 + 99
    GROUP BY branch_id
  )
  SELECT closing AS month, branch_id, b.branch_name, tx_count,
         CAST(tx_value AS DECIMAL(25,2)) AS tx_value, failed_count, fraud_count
  FROM booked JOIN {dim_branches} b USING (branch_id);
END

-- Closes a month (:month as yyyymm): money in, money out and net of every branch, and the net of
-- all months closed so far.  A month that is no month, or without any transaction, stops the close.
BEGIN
  DECLARE booked BIGINT;

  IF :month % 100 NOT BETWEEN 1 AND 12 THEN
    SELECT raise_error(concat('not a month: ', :month));
  END IF;

  SET booked = (SELECT count(*) FROM {fact_transaction} WHERE month = :month);
  IF booked = 0 THEN
    SELECT raise_error(concat('month ', :month, ' has no transactions'));
  END IF;

  WITH flows AS (
    SELECT branch_id,
           sum(amount) FILTER (WHERE coalesce(NOT is_outflow, true)) AS money_in,
           sum(amount) FILTER (WHERE is_outflow) AS money_out
    FROM {fact_transaction}
    WHERE month = :month AND status = 'SUCCESS'
    GROUP BY branch_id
  ), closing AS (
    SELECT b.branch_id, coalesce(money_in, 0) AS money_in, coalesce(money_out, 0) AS money_out
    FROM {dim_branches} b LEFT JOIN flows f ON b.branch_id = f.branch_id
  ), earlier AS (
    SELECT branch_id, sum(net_flow) AS net FROM {closed_months}
    WHERE year * 100 + month < :month
    GROUP BY branch_id
  )
  SELECT int(:month DIV 100) AS year, int(:month % 100) AS month, c.branch_id,
         CAST(money_in AS DECIMAL(25,2)) AS money_in, CAST(money_out AS DECIMAL(25,2)) AS money_out,
         CAST(money_in - money_out AS DECIMAL(25,2)) AS net_flow,
         CAST(money_in - money_out + coalesce(net, 0) AS DECIMAL(25,2)) AS net_to_date
  FROM closing c LEFT JOIN earlier e ON c.branch_id = e.branch_id;
END

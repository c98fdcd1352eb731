-- A piece of time starts wherever a version starts or has just ended; its version is looked up on its first day.
WITH acc AS (SELECT DISTINCT * FROM md_account_d WHERE data_actual_date <= data_actual_end_date),
cuts AS (SELECT account_rk, data_actual_date AS day FROM acc UNION SELECT account_rk, data_actual_end_date + 1 FROM acc),
pieces AS (SELECT account_rk, day, lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS last_day FROM cuts),
held AS (
  SELECT p.*, a.account_number, a.char_type, a.currency_rk, a.currency_code,
         row_number() OVER (PARTITION BY p.account_rk, p.day ORDER BY a.data_actual_date DESC) AS rn
  FROM pieces p JOIN acc a ON a.account_rk = p.account_rk AND p.day BETWEEN a.data_actual_date AND a.data_actual_end_date
),
marked AS (
  SELECT *, CASE WHEN lag(last_day) OVER w = day - 1 AND lag(account_number) OVER w = account_number AND lag(char_type) OVER w = char_type
                      AND lag(currency_rk) OVER w = currency_rk AND lag(currency_code) OVER w = currency_code THEN 0 ELSE 1 END AS fresh
  FROM held WHERE rn = 1 WINDOW w AS (PARTITION BY account_rk ORDER BY day)
),
runs AS (SELECT *, SUM(fresh) OVER (PARTITION BY account_rk ORDER BY day) AS run FROM marked)
SELECT account_rk, MIN(day) AS data_actual_date, MAX(last_day) AS data_actual_end_date,
       MIN(account_number) AS account_number, MIN(char_type) AS char_type, MIN(currency_rk) AS currency_rk, MIN(currency_code) AS currency_code
FROM runs GROUP BY account_rk, run

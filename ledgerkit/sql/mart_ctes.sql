acc AS (SELECT DISTINCT * FROM md_account_d),
rates AS (SELECT DISTINCT * FROM md_exchange_rate_d),
led AS (SELECT DISTINCT * FROM md_ledger_account_s),
days AS (SELECT CAST(t.d AS DATE) AS on_date
         FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2018-04-01', INTERVAL 1 DAY) t(d)),
ver_day AS (
  SELECT on_date, account_rk, char_type, currency_rk, currency_code, account_number FROM (
    SELECT d.on_date, a.*,
           row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
    FROM days d JOIN acc a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date) x
  WHERE rn = 1
),
rate_day AS (
  SELECT c.currency_rk, d.on_date,
         (SELECT r.reduced_cource FROM rates r
          WHERE r.currency_rk = c.currency_rk AND d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
          ORDER BY r.data_actual_date DESC LIMIT 1) AS rate,
         EXISTS (SELECT 1 FROM rates r
                 WHERE r.currency_rk = c.currency_rk AND d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date) AS found
  FROM (SELECT DISTINCT currency_rk FROM acc UNION SELECT DISTINCT currency_rk FROM rates) c, days d
),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(0 AS DECIMAL(23,8)) AS d
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
),
sides AS (SELECT on_date, account_rk, CAST(SUM(c) AS DECIMAL(23,8)) AS c, CAST(SUM(d) AS DECIMAL(23,8)) AS d
          FROM legs GROUP BY 1, 2),
tv AS (
  SELECT s.on_date, s.account_rk, v.currency_rk, v.currency_code, v.account_number, v.char_type,
         rd.rate, COALESCE(rd.found, false) AS found,
         s.c AS credit_amount,
         CAST(s.c * COALESCE(rd.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
         s.d AS debet_amount,
         CAST(s.d * COALESCE(rd.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM sides s JOIN ver_day v ON v.on_date = s.on_date AND v.account_rk = s.account_rk
  LEFT JOIN rate_day rd ON rd.currency_rk = v.currency_rk AND rd.on_date = s.on_date
),
seed AS (
  SELECT b.on_date, b.account_rk, b.balance_out,
         CAST(b.balance_out * COALESCE(rd.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
  FROM (SELECT DISTINCT * FROM ft_balance_f) b
  LEFT JOIN (SELECT r.currency_rk, r.reduced_cource AS rate,
                    row_number() OVER (PARTITION BY r.currency_rk ORDER BY r.data_actual_date DESC) AS rn
             FROM rates r WHERE DATE '2017-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date) rd
    ON rd.currency_rk = b.currency_rk AND rd.rn = 1
  WHERE b.on_date = DATE '2017-12-31'
),
moves AS (
  SELECT v.on_date, v.account_rk,
         (CASE WHEN v.char_type = 'А' THEN 1 ELSE -1 END) * (COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0))
           + CASE WHEN v.on_date = DATE '2018-01-01' THEN COALESCE(s.balance_out, 0) ELSE 0 END AS mv,
         (CASE WHEN v.char_type = 'А' THEN 1 ELSE -1 END) * (COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0))
           + CASE WHEN v.on_date = DATE '2018-01-01' THEN COALESCE(s.balance_out_rub, 0) ELSE 0 END AS mv_rub,
         v.on_date - CAST(row_number() OVER (PARTITION BY v.account_rk ORDER BY v.on_date) AS INTEGER) AS island
  FROM ver_day v
  LEFT JOIN tv t ON t.on_date = v.on_date AND t.account_rk = v.account_rk
  LEFT JOIN seed s ON s.account_rk = v.account_rk
),
bal AS (
  SELECT on_date, account_rk,
         CAST(SUM(mv) OVER (PARTITION BY account_rk, island ORDER BY on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(23,8)) AS balance_out,
         CAST(SUM(mv_rub) OVER (PARTITION BY account_rk, island ORDER BY on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(23,8)) AS balance_out_rub
  FROM moves
),
bal_all AS (SELECT on_date, account_rk, balance_out, balance_out_rub FROM seed
            UNION ALL SELECT * FROM bal)

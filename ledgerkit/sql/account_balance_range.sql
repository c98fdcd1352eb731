-- Closing balance per valid account and day, 2018-01-01..2018-03-31, rolled day by day
-- from the 2017-12-31 snapshot with a recursive query (one step per day).
WITH RECURSIVE
acc AS (SELECT DISTINCT * FROM md_account_d),
rates AS (SELECT DISTINCT * FROM md_exchange_rate_d),
bal0 AS (SELECT DISTINCT * FROM ft_balance_f),
days AS (SELECT CAST(t.d AS DATE) AS on_date
         FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2018-04-01', INTERVAL 1 DAY) t(d)),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(0 AS DECIMAL(23,8)) AS d
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
),
sides AS (SELECT on_date, account_rk, SUM(c) AS c, SUM(d) AS d FROM legs GROUP BY 1, 2),
ver AS (
  SELECT d.on_date, a.account_rk, a.char_type, a.currency_rk,
         row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM days d JOIN acc a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
rated AS (
  SELECT v.on_date, v.account_rk, v.char_type, s.c, s.d,
         COALESCE((SELECT r.reduced_cource FROM rates r
                   WHERE r.currency_rk = v.currency_rk AND v.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                   ORDER BY r.data_actual_date DESC LIMIT 1), CAST(1 AS DECIMAL(14,8))) AS rate
  FROM ver v LEFT JOIN sides s ON s.on_date = v.on_date AND s.account_rk = v.account_rk
  WHERE v.rn = 1
),
moves AS (
  SELECT on_date, account_rk,
         (CASE WHEN char_type = 'А' THEN 1 ELSE -1 END)
           * (COALESCE(CAST(d AS DECIMAL(23,8)), 0) - COALESCE(CAST(c AS DECIMAL(23,8)), 0)) AS mv,
         (CASE WHEN char_type = 'А' THEN 1 ELSE -1 END)
           * (COALESCE(CAST(CAST(d AS DECIMAL(23,8)) * rate AS DECIMAL(23,8)), 0)
              - COALESCE(CAST(CAST(c AS DECIMAL(23,8)) * rate AS DECIMAL(23,8)), 0)) AS mv_rub
  FROM rated
  UNION ALL
  SELECT on_date, -1, 0, 0 FROM days  -- one marker row per day keeps the recursion going
),
seed AS (
  SELECT b.account_rk, b.balance_out AS b,
         CAST(b.balance_out * COALESCE(
           (SELECT r.reduced_cource FROM rates r
            WHERE r.currency_rk = b.currency_rk AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
            ORDER BY r.data_actual_date DESC LIMIT 1), CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS br
  FROM bal0 b WHERE b.on_date = DATE '2017-12-31'
),
roll(on_date, account_rk, b, br) AS (
  SELECT DATE '2017-12-31', account_rk, CAST(b AS DECIMAL(38,8)), CAST(br AS DECIMAL(38,8)) FROM seed
  UNION ALL
  SELECT DATE '2017-12-31', -1, CAST(0 AS DECIMAL(38,8)), CAST(0 AS DECIMAL(38,8))
  UNION ALL
  SELECT m.on_date, m.account_rk,
         CAST(SUM(CASE WHEN p.account_rk = m.account_rk THEN COALESCE(p.b, 0) ELSE 0 END) + m.mv AS DECIMAL(38,8)),
         CAST(SUM(CASE WHEN p.account_rk = m.account_rk THEN COALESCE(p.br, 0) ELSE 0 END) + m.mv_rub AS DECIMAL(38,8))
  FROM roll p JOIN moves m
    ON m.on_date = p.on_date + 1 AND (p.account_rk = m.account_rk OR p.account_rk = -1)
  GROUP BY m.on_date, m.account_rk, m.mv, m.mv_rub
)
SELECT on_date, account_rk, CAST(b AS DECIMAL(23,8)) AS balance_out, CAST(br AS DECIMAL(23,8)) AS balance_out_rub
FROM roll WHERE account_rk <> -1 AND on_date >= DATE '2018-01-01'

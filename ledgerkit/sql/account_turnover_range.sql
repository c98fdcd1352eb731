-- Daily turnover per account, 2018-01-01..2018-03-31, in account currency and roubles.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
rates AS (SELECT DISTINCT * FROM md_exchange_rate_d),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         credit_amount AS c, CAST(0 AS DECIMAL(23,8)) AS d
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
),
sides AS (SELECT on_date, account_rk, SUM(c) AS c, SUM(d) AS d FROM legs GROUP BY 1, 2),
ver AS (
  SELECT s.*, a.currency_rk,
         row_number() OVER (PARTITION BY s.on_date, s.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM sides s JOIN acc a
    ON a.account_rk = s.account_rk AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
rated AS (
  SELECT v.on_date, v.account_rk, v.c, v.d,
         (SELECT r.reduced_cource FROM rates r
          WHERE r.currency_rk = v.currency_rk AND v.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
          ORDER BY r.data_actual_date DESC LIMIT 1) AS rate
  FROM ver v WHERE rn = 1
)
SELECT on_date, account_rk,
       CAST(c AS DECIMAL(23,8)) AS credit_amount,
       CAST(CAST(c AS DECIMAL(23,8)) * COALESCE(rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(d AS DECIMAL(23,8)) AS debet_amount,
       CAST(CAST(d AS DECIMAL(23,8)) * COALESCE(rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
FROM rated

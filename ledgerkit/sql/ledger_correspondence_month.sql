WITH acc AS (SELECT DISTINCT * FROM md_account_d),
rates AS (SELECT DISTINCT * FROM md_exchange_rate_d),
sides AS (SELECT DISTINCT oper_date, debet_account_rk AS account_rk FROM ft_posting_f
          UNION SELECT DISTINCT oper_date, credit_account_rk FROM ft_posting_f),
held AS (
  SELECT s.*, substr(a.account_number, 1, 5) AS ledger, a.currency_rk,
         row_number() OVER (PARTITION BY s.oper_date, s.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM sides s JOIN acc a ON a.account_rk = s.account_rk AND s.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
rated AS (
  SELECT h.oper_date, h.account_rk, h.ledger, r.reduced_cource AS rate,
         row_number() OVER (PARTITION BY h.oper_date, h.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) AS rn
  FROM held h LEFT JOIN rates r ON r.currency_rk = h.currency_rk AND h.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE h.rn = 1
),
side AS (SELECT oper_date, account_rk, ledger, COALESCE(rate, CAST(1 AS DECIMAL(14,8))) AS rate FROM rated WHERE rn = 1)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month_start, d.ledger AS debet_ledger, c.ledger AS credit_ledger, COUNT(*) AS postings,
       CAST(SUM(p.debet_amount * d.rate) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(SUM(p.credit_amount * c.rate) AS DECIMAL(23,8)) AS credit_amount_rub
FROM ft_posting_f p
LEFT JOIN side d ON d.oper_date = p.oper_date AND d.account_rk = p.debet_account_rk
LEFT JOIN side c ON c.oper_date = p.oper_date AND c.account_rk = p.credit_account_rk
GROUP BY 1, 2, 3

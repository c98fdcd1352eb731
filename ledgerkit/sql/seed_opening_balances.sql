-- Opening balance-mart rows for 2017-12-31, converted at the snapshot currency's rate.
WITH bal AS (SELECT DISTINCT * FROM ft_balance_f),
rates AS (SELECT DISTINCT * FROM md_exchange_rate_d)
SELECT b.on_date, b.account_rk, b.balance_out,
       CAST(b.balance_out * COALESCE(
         (SELECT r.reduced_cource FROM rates r
          WHERE r.currency_rk = b.currency_rk AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
          ORDER BY r.data_actual_date DESC LIMIT 1), CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
FROM bal b WHERE b.on_date = DATE '2017-12-31'

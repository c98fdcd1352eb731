closing AS (SELECT account_rk, balance_out_rub AS closing FROM bal WHERE on_date = DATE '2018-03-31' AND balance_out_rub <> 0),
moved AS (
  SELECT b.account_rk, b.on_date, c.closing,
         sign(c.closing) * (b.balance_out_rub - COALESCE(p.balance_out_rub, 0)) AS part
  FROM bal b JOIN closing c ON c.account_rk = b.account_rk
  LEFT JOIN bal_all p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
),
covered AS (
  SELECT m.account_rk, m.on_date, m.closing, m.part,
         COALESCE((SELECT SUM(l.part) FROM moved l WHERE l.account_rk = m.account_rk AND l.on_date > m.on_date AND l.part > 0), 0) AS later
  FROM moved m WHERE m.part > 0
),
dated AS (SELECT account_rk, on_date AS came_in, sign(closing) * least(part, abs(closing) - later) AS amount FROM covered WHERE abs(closing) > later),
older AS (
  SELECT c.account_rk, CAST(NULL AS DATE) AS came_in, c.closing - COALESCE((SELECT SUM(d.amount) FROM dated d WHERE d.account_rk = c.account_rk), 0) AS amount
  FROM closing c
)
SELECT account_rk, came_in, CAST(amount AS DECIMAL(23,8)) AS amount FROM dated
UNION ALL SELECT account_rk, came_in, CAST(amount AS DECIMAL(23,8)) FROM older WHERE amount <> 0

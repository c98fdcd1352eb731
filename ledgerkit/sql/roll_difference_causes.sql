valid AS (
  SELECT p.from_date, p.to_date, a.account_rk, a.char_type, substr(a.account_number, 1, 5) AS ledger_account,
         CASE WHEN a.currency_code IN ('643', '810') THEN 'RUB' ELSE 'VAL' END AS currency_class,
         row_number() OVER (PARTITION BY p.from_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM periods p JOIN acc a ON p.to_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
reported AS (
  SELECT v.*, CASE WHEN MIN(char_type) OVER (PARTITION BY from_date, ledger_account) = 'А' THEN 1 ELSE -1 END AS side
  FROM valid v
  WHERE rn = 1 AND EXISTS (SELECT 1 FROM led l WHERE l.ledger_account = TRY_CAST(v.ledger_account AS BIGINT) AND v.to_date BETWEEN l.start_date AND l.end_date)
),
causes AS (
  SELECT r.from_date, r.account_rk, r.ledger_account, r.currency_class,
         COALESCE((SELECT SUM(b.balance_out_rub) FROM bal_all b WHERE b.account_rk = r.account_rk AND b.on_date = r.to_date), 0)
         - COALESCE((SELECT SUM(b.balance_out_rub) FROM bal_all b WHERE b.account_rk = r.account_rk AND b.on_date = r.from_date - 1), 0)
         - r.side * COALESCE((SELECT SUM(COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0)) FROM tv t
                              WHERE t.account_rk = r.account_rk AND t.on_date BETWEEN r.from_date AND r.to_date), 0) AS difference,
         COALESCE((SELECT SUM(((CASE WHEN t.char_type = 'А' THEN 1 ELSE -1 END) - r.side)
                              * (COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0))) FROM tv t
                   WHERE t.account_rk = r.account_rk AND t.on_date BETWEEN r.from_date AND r.to_date), 0) AS side_part
  FROM reported r
)
SELECT from_date, account_rk, ledger_account, currency_class, CAST(difference AS DECIMAL(24,8)) AS difference,
       CAST(side_part AS DECIMAL(24,8)) AS side_part, CAST(difference - side_part AS DECIMAL(24,8)) AS gap_part
FROM causes WHERE side_part <> 0 OR difference <> side_part

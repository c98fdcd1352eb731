rep AS (
  SELECT p.from_date, p.to_date, a.account_rk, substr(a.account_number, 1, 5) AS ledger_account, a.char_type,
         CASE WHEN a.currency_code IN ('643', '810') THEN 'RUB' ELSE 'VAL' END AS cls, l.chapter
  FROM periods p
  JOIN (SELECT a.*, p2.from_date AS pf,
               row_number() OVER (PARTITION BY p2.from_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
        FROM acc a JOIN periods p2 ON p2.to_date BETWEEN a.data_actual_date AND a.data_actual_end_date) a
    ON a.pf = p.from_date AND a.rn = 1
  JOIN (SELECT l.*, p3.from_date AS pf,
               row_number() OVER (PARTITION BY p3.from_date, l.ledger_account ORDER BY l.start_date DESC) AS rn
        FROM led l JOIN periods p3 ON p3.to_date BETWEEN l.start_date AND l.end_date) l
    ON l.pf = p.from_date AND l.rn = 1 AND l.ledger_account = TRY_CAST(substr(a.account_number, 1, 5) AS BIGINT)
),
facts AS (
  SELECT r.*,
         (SELECT SUM(b.balance_out_rub) FROM bal_all b WHERE b.account_rk = r.account_rk AND b.on_date = r.from_date - 1) AS bin,
         (SELECT SUM(t.debet_amount_rub) FROM tv t WHERE t.account_rk = r.account_rk AND t.on_date BETWEEN r.from_date AND r.to_date) AS deb,
         (SELECT SUM(t.credit_amount_rub) FROM tv t WHERE t.account_rk = r.account_rk AND t.on_date BETWEEN r.from_date AND r.to_date) AS cre,
         (SELECT SUM(b.balance_out_rub) FROM bal_all b WHERE b.account_rk = r.account_rk AND b.on_date = r.to_date) AS bout
  FROM rep r
),
agg AS (
  SELECT from_date, to_date, MIN(chapter) AS chapter, ledger_account, MIN(char_type) AS characteristic,
         CAST(COALESCE(SUM(CASE WHEN cls = 'RUB' THEN bin END), 0) AS DECIMAL(23,8)) AS balance_in_rub,
         CAST(COALESCE(SUM(CASE WHEN cls = 'VAL' THEN bin END), 0) AS DECIMAL(23,8)) AS balance_in_val,
         CAST(COALESCE(SUM(CASE WHEN cls = 'RUB' THEN deb END), 0) AS DECIMAL(23,8)) AS turn_deb_rub,
         CAST(COALESCE(SUM(CASE WHEN cls = 'VAL' THEN deb END), 0) AS DECIMAL(23,8)) AS turn_deb_val,
         CAST(COALESCE(SUM(CASE WHEN cls = 'RUB' THEN cre END), 0) AS DECIMAL(23,8)) AS turn_cre_rub,
         CAST(COALESCE(SUM(CASE WHEN cls = 'VAL' THEN cre END), 0) AS DECIMAL(23,8)) AS turn_cre_val,
         CAST(COALESCE(SUM(CASE WHEN cls = 'RUB' THEN bout END), 0) AS DECIMAL(23,8)) AS balance_out_rub,
         CAST(COALESCE(SUM(CASE WHEN cls = 'VAL' THEN bout END), 0) AS DECIMAL(23,8)) AS balance_out_val
  FROM facts GROUP BY from_date, to_date, ledger_account
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       balance_in_rub, balance_in_val, CAST(balance_in_rub + balance_in_val AS DECIMAL(23,8)) AS balance_in_total,
       turn_deb_rub, turn_deb_val, CAST(turn_deb_rub + turn_deb_val AS DECIMAL(23,8)) AS turn_deb_total,
       turn_cre_rub, turn_cre_val, CAST(turn_cre_rub + turn_cre_val AS DECIMAL(23,8)) AS turn_cre_total,
       balance_out_rub, balance_out_val, CAST(balance_out_rub + balance_out_val AS DECIMAL(23,8)) AS balance_out_total
FROM agg

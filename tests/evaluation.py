"""Held-out quality checks for the learned reports, computed independently with DuckDB and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd

BILLED = "upper(rtrim(i.status)) = 'F'"


def auc(labels, scores) -> float:
    """Area under the ROC curve (Mann-Whitney form, ties counted half)."""
    y = np.asarray(labels, dtype=int)
    s = pd.Series(np.asarray(scores, dtype=float)).rank(method="average").to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    return float((s[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def kmeans_fixed_point_gap(pdf: pd.DataFrame, k: int = 5) -> float:
    """Largest excess of a customer's distance to its own centre over its nearest centre."""
    x = pdf[["x1", "x2", "x3"]].to_numpy()
    seg = pdf["segment"].to_numpy()
    centres = np.array([x[seg == j].mean(0) for j in range(k)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(2)
    return float((d[np.arange(len(x)), seg] - d.min(1)).max())


def recency_baseline(con) -> pd.DataFrame:
    return con.execute(f"""
        SELECT i.customer_id, date_diff('day', CAST(MAX(i.issued_at) AS DATE), DATE '2025-01-01') AS days_since
        FROM invoices i
        WHERE i.customer_id IS NOT NULL AND {BILLED} AND i.issued_at < TIMESTAMP '2025-01-01'
        GROUP BY 1""").df()


def recommendation_hit_rates(con, recs: pd.DataFrame) -> tuple[float, float]:
    """Share of evaluated customers with a June hit: for the model and for the popularity baseline."""
    con.register("recs", recs)
    q = f"""
    WITH lines AS (
      SELECT i.customer_id, it.product_id, i.issued_at, it.qty
      FROM invoices i JOIN invoice_items it
        ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
      WHERE i.customer_id IS NOT NULL AND {BILLED} AND it.product_id IS NOT NULL),
    train AS (
      SELECT customer_id, product_id FROM lines
      WHERE issued_at >= TIMESTAMP '2024-07-01' AND issued_at < TIMESTAMP '2025-06-01'
      GROUP BY 1, 2 HAVING SUM(qty) > 0),
    june AS (
      SELECT DISTINCT customer_id, product_id FROM lines
      WHERE issued_at >= TIMESTAMP '2025-06-01' AND issued_at < TIMESTAMP '2025-07-01'),
    evaluated AS (
      SELECT DISTINCT j.customer_id FROM june j
      WHERE j.customer_id IN (SELECT customer_id FROM train)
        AND NOT EXISTS (SELECT 1 FROM train t WHERE t.customer_id = j.customer_id AND t.product_id = j.product_id)),
    pop AS (SELECT product_id, COUNT(*) AS buyers FROM train GROUP BY 1),
    base AS (
      SELECT customer_id, product_id FROM (
        SELECT u.customer_id, p.product_id,
               row_number() OVER (PARTITION BY u.customer_id ORDER BY p.buyers DESC, p.product_id) AS rk
        FROM (SELECT DISTINCT customer_id FROM train) u, pop p
        WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.customer_id = u.customer_id AND t.product_id = p.product_id))
      WHERE rk <= 10)
    SELECT
      (SELECT COUNT(*) FROM evaluated e WHERE EXISTS (
          SELECT 1 FROM recs r JOIN june j ON j.customer_id = r.customer_id AND j.product_id = r.product_id
          WHERE r.customer_id = e.customer_id)) * 1.0 / (SELECT COUNT(*) FROM evaluated),
      (SELECT COUNT(*) FROM evaluated e WHERE EXISTS (
          SELECT 1 FROM base r JOIN june j ON j.customer_id = r.customer_id AND j.product_id = r.product_id
          WHERE r.customer_id = e.customer_id)) * 1.0 / (SELECT COUNT(*) FROM evaluated)
    """
    model, baseline = con.execute(q).fetchall()[0]
    return float(model), float(baseline)


def forecast_errors(con, forecast: pd.DataFrame) -> tuple[float, float]:
    """Weighted absolute error of the forecast and of the last-month forecast, over forecast products."""
    con.register("fc", forecast)
    q = f"""
    WITH m AS (
      SELECT it.product_id, strftime(i.issued_at, '%Y/%m') AS period,
             SUM(COALESCE(it.qty, 0) + COALESCE(it.bonus_qty, 0)) AS units
      FROM invoices i JOIN invoice_items it
        ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
      WHERE {BILLED} GROUP BY 1, 2)
    SELECT SUM(abs(f.forecast - COALESCE(a.units, 0))) / SUM(COALESCE(a.units, 0)),
           SUM(abs(COALESCE(n.units, 0) - COALESCE(a.units, 0))) / SUM(COALESCE(a.units, 0))
    FROM fc f
    LEFT JOIN m a ON a.product_id = f.product_id AND a.period = '2025/06'
    LEFT JOIN m n ON n.product_id = f.product_id AND n.period = '2025/05'
    """
    model, naive = con.execute(q).fetchall()[0]
    return float(model), float(naive)


def forecast_population(con) -> set:
    rows = con.execute(f"""
      SELECT DISTINCT it.product_id FROM invoices i JOIN invoice_items it
        ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
      WHERE {BILLED} AND i.issued_at >= TIMESTAMP '2025-03-01' AND i.issued_at < TIMESTAMP '2025-06-01'
        AND it.product_id IS NOT NULL""").fetchall()
    return {r[0] for r in rows}

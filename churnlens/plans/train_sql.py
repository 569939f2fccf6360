"""Reference SQL for the class counts before and after oversampling."""

from __future__ import annotations

from churnlens.plans.tables_sql import STAGED_CTES

LABEL_DISTRIBUTION_SQL = f"""WITH {STAGED_CTES},
last_orders AS (
    SELECT max(purchased_at) AS latest FROM stg_orders JOIN stg_customers USING (customer_id) GROUP BY customer_id),
labelled AS (
    SELECT latest <= (SELECT reference_date FROM ref) - INTERVAL 91 DAY AS label FROM last_orders),
before AS (SELECT label, count(*) AS n FROM labelled GROUP BY label),
train AS (SELECT label, n - round(0.2 * n) AS n_train FROM before)
SELECT 'before' AS stage, CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS rows FROM before
UNION ALL
SELECT 'after', CAST(label AS INTEGER), CAST((SELECT max(n_train) FROM train) AS BIGINT) FROM train
"""

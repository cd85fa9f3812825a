"""Feature drift job: tells when the direction model needs retraining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import drift
from lodestar.operators import features as ft
from lodestar.plans.research import BUILD_DAILY_FEATURES_SQL, LEAKAGE_FREE_SPLIT_SQL, daily_panel
from lodestar.session import cut_lineage

FEATURE_DRIFT_SQL = f"""
WITH f AS MATERIALIZED ({BUILD_DAILY_FEATURES_SQL}), s AS ({LEAKAGE_FREE_SPLIT_SQL}),
l AS MATERIALIZED (SELECT sec_code, trade_date, feature, value
     FROM f UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(ft.FEATURES)}))),
r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY feature) AS total
      FROM l JOIN s USING (sec_code, trade_date) WHERE split = 'train'),
edges AS (SELECT feature, k, min(value) AS edge FROM r, range(1, 10) t(k)
          WHERE rn * 10 >= k * total GROUP BY ALL),
lists AS (SELECT feature, list(edge) AS edges FROM edges GROUP BY feature),
e AS (SELECT feature, len(list_filter(edges, lambda x: x < value)) AS bin, count(*) / any_value(total) AS share
      FROM r JOIN lists USING (feature) GROUP BY ALL),
c AS (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, feature, value,
             len(list_filter(edges, lambda x: x < value)) AS bin
      FROM l LEFT JOIN lists USING (feature) WHERE trade_date >= DATE '{ft.DEFAULT_CUTOFF}'),
m AS (SELECT month, feature, count(value) AS n, 1 - count(value) / count(*) AS null_share FROM c GROUP BY ALL),
a AS (SELECT month, feature, bin, count(*) AS n_bin FROM c WHERE value IS NOT NULL GROUP BY ALL),
shares AS (SELECT m.month, m.feature, m.n, m.null_share,
                  greatest(coalesce(n_bin, 0) / m.n, 0.0001) AS a, greatest(coalesce(share, 0), 0.0001) AS e
           FROM m CROSS JOIN range(0, 10) t(b)
           LEFT JOIN a ON a.month = m.month AND a.feature = m.feature AND a.bin = b
           LEFT JOIN e ON e.feature = m.feature AND e.bin = b)
SELECT month, feature, n, null_share,
       CASE WHEN n > 0 AND feature IN (SELECT feature FROM lists) THEN sum((a - e) * ln(a / e)) END AS psi
FROM shares GROUP BY month, feature, n, null_share
"""


def feature_drift_report(spark: SparkSession, base_dir: str, cutoff: dt.date = ft.DEFAULT_CUTOFF) -> DataFrame:
    """Monthly drift of each model feature since ``cutoff``, against the rows that the model learnt from."""
    panel = cut_lineage(daily_panel(spark, base_dir))
    reference = ft.split_rows(panel, cutoff).where("split = 'train'")
    return drift.monthly_drift(reference, panel.where(F.col("trade_date") >= F.lit(cutoff)), ft.FEATURES)

"""Risk operators: pairwise return correlation, minimum variance and clustering.

All-pairs correlation is computed as blocked matrix products.  Securities are
hashed into blocks of about ``block_size``; for each trade date and block the
returns become one array row, and each pair of blocks is one group whose
inputs are (dates x block) matrices.  No row-level pairs are ever emitted,
every pair of securities is still counted, and each block pair keeps only the
top ``k`` peers per security before the final ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST_VARIANCE = 1e-8  # of daily returns; keeps the cost of a period without price changes finite
PAIR_SCHEMA = "block_a int, pos_a int, block_b int, pos_b int, corr double, n_common bigint"


def _block_matrix(positions: pd.Series, returns: pd.Series, size: int) -> np.ndarray:
    """Dense (dates x size) matrix with NaN where a security has no return."""
    m = np.full((len(positions), size), np.nan)
    date = np.repeat(np.arange(len(positions)), positions.map(len))
    m[date, np.concatenate(positions.tolist())] = np.concatenate(returns.tolist())
    return m


def _top_pairs(pdf: pd.DataFrame, k: int, min_common: int) -> pd.DataFrame:
    ba, bb = int(pdf["block_a"].iloc[0]), int(pdf["block_b"].iloc[0])
    na, nb = int(pdf["size_a"].iloc[0]), int(pdf["size_b"].iloc[0])
    x = _block_matrix(pdf["at_a"], pdf["r_a"], na)
    y = _block_matrix(pdf["at_b"], pdf["r_b"], nb)
    mx, my = ~np.isnan(x), ~np.isnan(y)
    x0, y0 = np.where(mx, x, 0.0), np.where(my, y, 0.0)
    fx, fy = mx.astype(float), my.astype(float)
    n = fx.T @ fy
    sx, sy = x0.T @ fy, fx.T @ y0
    sxx, syy, sxy = (x0 * x0).T @ fy, fx.T @ (y0 * y0), x0.T @ y0
    with np.errstate(divide="ignore", invalid="ignore"):
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        cov = sxy - sx * sy / n
        corr = cov / np.sqrt(vx * vy)
    ok = (n >= min_common) & (vx > 1e-12 * sxx) & (vy > 1e-12 * syy)
    if ba == bb:
        np.fill_diagonal(ok, False)
    out = []
    for direction in (0, 1):
        if direction == 1 and ba == bb:
            break  # a diagonal block already holds both orders of each pair
        c = corr if direction == 0 else corr.T
        o = ok if direction == 0 else ok.T
        cnt = n if direction == 0 else n.T
        src, dst = (ba, bb) if direction == 0 else (bb, ba)
        for i in range(c.shape[0]):
            cand = np.nonzero(o[i])[0]
            if cand.size == 0:
                continue
            # corr descending, then position (= code order inside a block) ascending
            order = cand[np.lexsort((cand, -c[i, cand]))][:k]
            for j in order:
                out.append((src, i, dst, int(j), float(c[i, j]), int(cnt[i, j])))
    return pd.DataFrame(out, columns=["block_a", "pos_a", "block_b", "pos_b", "corr", "n_common"])


def top_correlated_peers(returns: DataFrame, k: int = 5, min_common: int = 120,
                         block_size: int = 256) -> DataFrame:
    """For every security, the ``k`` other securities whose returns correlate most with it.

    ``returns`` has ``sec_code, trade_date, r``.
    """
    secs = returns.select("sec_code").distinct()
    n_blocks = max(1, math.ceil(secs.count() / block_size))
    secs = secs.withColumn("block", F.pmod(F.xxhash64("sec_code"), F.lit(n_blocks)).cast("int"))
    secs = secs.withColumn("pos", (F.row_number().over(
        Window.partitionBy("block").orderBy("sec_code")) - 1).cast("int"))
    sizes = secs.groupBy("block").agg(F.count(F.lit(1)).cast("int").alias("size"))
    cells = (returns.join(secs, "sec_code")
             .groupBy("trade_date", "block")
             .agg(F.collect_list(F.struct("pos", "r")).alias("cells"))
             .join(sizes, "block"))
    a = cells.select("trade_date", F.col("block").alias("block_a"),
                     F.col("cells.pos").alias("at_a"), F.col("cells.r").alias("r_a"), F.col("size").alias("size_a"))
    b = cells.select("trade_date", F.col("block").alias("block_b"),
                     F.col("cells.pos").alias("at_b"), F.col("cells.r").alias("r_b"), F.col("size").alias("size_b"))
    # Block pairs of one date: (number of blocks)^2 / 2 rows, not security pairs.
    grid = (a.join(b, "trade_date").where(F.col("block_a") <= F.col("block_b")))
    # Every block pair needs a row for each date even when one side is silent that day;
    # a missing date only removes common observations, so an inner join is exact.
    pairs = grid.groupBy("block_a", "block_b").applyInPandas(
        lambda pdf: _top_pairs(pdf, k, min_common), PAIR_SCHEMA)
    sa = secs.select(F.col("block").alias("block_a"), F.col("pos").alias("pos_a"),
                     F.col("sec_code"))
    sb = secs.select(F.col("block").alias("block_b"), F.col("pos").alias("pos_b"),
                     F.col("sec_code").alias("peer_code"))
    named = pairs.join(sa, ["block_a", "pos_a"]).join(sb, ["block_b", "pos_b"])
    w = Window.partitionBy("sec_code").orderBy(F.desc("corr"), F.asc("peer_code"))
    return (named.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("sec_code", "peer_code", "rank", "corr", "n_common"))


# --- minimum variance ---------------------------------------------------------------

def _project_simplex(v: np.ndarray) -> np.ndarray:
    """Euclidean projection onto {w >= 0, sum w = 1}."""
    u = np.sort(v)[::-1]
    css = np.cumsum(u) - 1.0
    idx = np.arange(1, len(v) + 1)
    rho = np.nonzero(u - css / idx > 0)[0][-1]
    theta = css[rho] / (rho + 1.0)
    return np.maximum(v - theta, 0.0)


def min_variance_weights(cov: np.ndarray, iters: int = 20000, tol: float = 1e-15) -> np.ndarray:
    """Long-only, fully invested weights minimising w' S w.

    Accelerated projected gradient on the simplex, then an exact solve of the
    equality-constrained problem on the support found, kept when it is
    feasible and no worse.
    """
    n = cov.shape[0]
    if n == 1:
        return np.ones(1)
    lip = 2.0 * max(np.linalg.eigvalsh(cov).max(), 1e-18)
    x = np.full(n, 1.0 / n)
    y, t = x.copy(), 1.0
    obj = x @ cov @ x
    for _ in range(iters):
        x_new = _project_simplex(y - (2.0 * cov @ y) / lip)
        t_new = (1.0 + math.sqrt(1.0 + 4.0 * t * t)) / 2.0
        y = x_new + ((t - 1.0) / t_new) * (x_new - x)
        new_obj = x_new @ cov @ x_new
        if abs(obj - new_obj) <= tol * max(abs(obj), 1e-300) and np.abs(x_new - x).max() < 1e-13:
            x = x_new
            break
        x, t, obj = x_new, t_new, new_obj
    support = np.nonzero(x > 1e-12)[0]
    m = len(support)
    kkt = np.zeros((m + 1, m + 1))
    kkt[:m, :m] = 2.0 * cov[np.ix_(support, support)]
    kkt[:m, m] = 1.0
    kkt[m, :m] = 1.0
    rhs = np.zeros(m + 1)
    rhs[m] = 1.0
    sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
    polished = np.zeros(n)
    polished[support] = sol[:m]
    if polished.min() >= 0 and abs(polished.sum() - 1) < 1e-12 \
            and polished @ cov @ polished <= x @ cov @ x:
        x = polished
    return x / x.sum()


def _min_variance_group(pdf: pd.DataFrame) -> pd.DataFrame:
    wide = pdf.pivot(index="trade_date", columns="sec_code", values="r").sort_index(axis=1)
    cov = np.atleast_2d(np.cov(wide.to_numpy(), rowvar=False, ddof=1))
    w = min_variance_weights(cov)
    return pd.DataFrame({"sec_code": list(wide.columns), "weight": w})


def min_variance_portfolio(member_returns: DataFrame) -> DataFrame:
    """Weights per ``group`` (for example an index) from complete return histories.

    ``member_returns`` has ``group, sec_code, trade_date, r``; one group holds
    the members of one index over a fixed window of days, so its size is bound
    by the index definition, not by the data volume.
    """
    return (member_returns.groupBy("group")
            .applyInPandas(lambda pdf: _min_variance_group(pdf.drop(columns=["group"])),
                           "sec_code string, weight double"))


# --- clustering -----------------------------------------------------------------

def return_vectors(returns: DataFrame, day_numbers: DataFrame, n_days: int) -> DataFrame:
    """One standardised return vector per security over a fixed set of day numbers.

    ``returns`` has ``sec_code, trade_date, r``; ``day_numbers`` maps
    ``cal_date`` to ``day_no`` in 1..n_days.  Missing days count as 0 after
    standardisation (no information).
    """
    sec = Window.partitionBy("sec_code")
    z = (returns.join(F.broadcast(day_numbers), returns.trade_date == day_numbers.cal_date)
         .withColumn("z", F.try_divide(F.col("r") - F.avg("r").over(sec), F.stddev_pop("r").over(sec))))
    entries = z.groupBy("sec_code").agg(
        F.map_from_entries(F.collect_list(F.struct("day_no", F.coalesce("z", F.lit(0.0))))).alias("m"),
        F.count(F.lit(1)).alias("n_obs"))
    dense = F.transform(F.sequence(F.lit(1), F.lit(n_days)),
                        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    return entries.select("sec_code", "n_obs", array_to_vector(dense).alias("features"))


def cluster_returns(vectors: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """K-means clusters of return vectors (MLlib, distributed Lloyd iterations)."""
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster",
                   maxIter=50).fit(vectors)
    out = model.transform(vectors)
    size = F.count(F.lit(1)).over(Window.partitionBy("cluster"))
    return out.select("sec_code", F.col("cluster").cast("int").alias("cluster"),
                      size.alias("cluster_size"), "n_obs")


def steady_periods(returns: np.ndarray, min_rows: int = 20, penalty: float = 3.0) -> list[int]:
    """First row of each period in the cheapest division of a return series into periods of steady volatility.

    A period of n rows costs ``n * ln(mean squared return)``, and each period
    ``penalty * ln(all rows)`` more.  Every possible last period of every
    prefix is compared, so the division is the best one, not only a good one.
    """
    n = len(returns)
    squares = np.concatenate([[0.0], np.cumsum(returns * returns)])
    cost, last_start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = 0.0
    for end in range(min(min_rows, n), n + 1):
        starts = np.arange(max(end - min_rows, 0) + 1)
        rows = end - starts
        level = np.maximum((squares[end] - squares[starts]) / np.maximum(rows, 1), LOWEST_VARIANCE)
        total = cost[starts] + rows * np.log(level) + penalty * np.log(n)
        last_start[end] = np.argmin(total)
        cost[end] = total[last_start[end]]
    periods, end = [], n
    while end > 0:
        end = int(last_start[end])
        periods.append(end)
    return periods[::-1]


def volatility_regimes(returns: DataFrame, min_rows: int = 20) -> DataFrame:
    """Periods of steady volatility per security; a task holds one security's daily returns at a time."""

    def divide(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", ignore_index=True)
        starts = steady_periods(pdf["r"].to_numpy(), min_rows)
        regime = pd.Series(np.searchsorted(starts, np.arange(len(pdf)), side="right"), name="regime_no")
        out = (pdf.assign(square=pdf["r"] ** 2).groupby(["sec_code", regime], dropna=False)
               .agg(start_date=("trade_date", "first"), end_date=("trade_date", "last"),
                    n_rows=("r", "size"), volatility=("square", "mean")).reset_index())
        out["volatility"] = np.sqrt(out["volatility"].clip(lower=LOWEST_VARIANCE))
        return out

    return returns.groupBy("sec_code").applyInPandas(
        divide, "sec_code string, regime_no int, start_date date, end_date date, n_rows int, volatility double")


def standardised_histories(returns: DataFrame, dates: DataFrame, n_dates: int, min_quotes: int) -> DataFrame:
    """One row per usable security: its standardised returns with a place for every date, 0 without a quote.

    ``dates`` numbers the dates by ``place`` from 0.  Securities with fewer than
    ``min_quotes`` returns, or with the same return every day, are left out.
    """

    @F.pandas_udf("array<double>")
    def spread(places: pd.Series, values: pd.Series) -> pd.Series:
        def one_security(at, r):
            history = np.zeros(n_dates)
            history[at] = (r - r.mean()) / r.std(ddof=1)
            return history
        return pd.Series([one_security(at, r) for at, r in zip(places, values)])

    usable = (returns.where("r is not null").join(F.broadcast(dates), "trade_date")
              .groupBy("sec_code").agg(F.collect_list(F.struct("place", "r")).alias("quoted"),
                                       (F.max("r") > F.min("r")).alias("moves"))
              .where((F.size("quoted") >= min_quotes) & F.col("moves")))
    return usable.select("sec_code", spread("quoted.place", "quoted.r").alias("z"))


def return_components(returns: DataFrame, n_components: int = 5, min_quotes: int = 120) -> tuple[DataFrame, DataFrame]:
    """Common movements behind all returns: each security's loadings, and each component's value per date.

    With one row per date and one column per security in Z, the products ZZ' and
    Z'Z have the same positive eigenvalues, and an eigenvector of the first gives
    that of the second.  Securities are spread over the tasks; what reaches one
    place is the matrix of dates by dates (20 years: 200 MB), however many
    securities there are.  The sign of a component makes its first loading by
    security code positive.
    """
    spark = returns.sparkSession
    loading_schema = "component int, sec_code string, loading double, share double"
    value_schema = "trade_date date, component int, value double"
    quoted = sorted(row.trade_date for row in returns.select("trade_date").where("trade_date is not null").distinct().collect())
    dates = spark.createDataFrame(list(zip(quoted, range(len(quoted)))), "trade_date date, place int")
    histories = standardised_histories(returns, dates, len(quoted), min_quotes).persist()
    if histories.isEmpty():
        return spark.createDataFrame([], loading_schema), spark.createDataFrame([], value_schema)
    rows = MLUtils.convertVectorColumnsFromML(histories.select(array_to_vector("z").alias("z")), "z")
    products = RowMatrix(rows).computeGramianMatrix().toArray()
    powers, movements = np.linalg.eigh(products)
    powers, movements = powers[::-1][:n_components], movements[:, ::-1][:, :n_components]
    shares = powers / np.trace(products)
    kept = shares > 1e-12
    powers, movements, shares = powers[kept], movements[:, kept], shares[kept]
    to_loadings = movements / np.sqrt(powers)

    @F.pandas_udf("array<double>")
    def project(z: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(z.to_numpy()) @ to_loadings))

    loadings = histories.select("sec_code", F.posexplode(project("z")).alias("place", "loading"))
    first = (loadings.where(F.abs("loading") > 1e-9).groupBy("place")
             .agg(F.min_by("loading", "sec_code").alias("loading")).collect())
    signs = np.ones(len(shares))
    for row in first:
        signs[row.place] = np.sign(row.loading)
    components = spark.createDataFrame([(c, c + 1, float(signs[c]), float(shares[c])) for c in range(len(shares))],
                                       "place int, component int, sign double, share double")
    signed = (loadings.join(F.broadcast(components), "place")
              .select("component", "sec_code", (F.col("loading") * F.col("sign")).alias("loading"), "share"))
    daily = movements * np.sqrt(powers) * signs
    values = [(day, c + 1, float(daily[t, c])) for t, day in enumerate(quoted) for c in range(len(shares))]
    return signed, spark.createDataFrame(values, value_schema)

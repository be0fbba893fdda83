"""Divide rows into segments of similar measures.

The work is Lloyd's method on counted combinations of values: every pass assigns each
combination to the nearest centre and takes the mean of each segment in one
aggregate.  The first centres come from a bounded sample, on which Spark ML's k-means
is started several times; all rows decide the final ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.session import stored

Centres = list[list[float]]


def scaled(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Each measure less its mean, over its sample deviation; 0 where null or constant."""
    moments = df.agg(*[f(m).alias(f"{i}_{f.__name__}") for i, m in enumerate(map(col_of, measures)) for f in (F.avg, F.stddev_samp)])
    found = moments.first()
    columns = []
    for i, m in enumerate(measures):
        mean, deviation = found[2 * i], found[2 * i + 1]
        usable = deviation is not None and 0 < deviation < float("inf")
        columns.append(F.coalesce((col_of(m) - mean) / deviation, F.lit(0.0)) if usable else F.lit(0.0))
    return columns


def nearest(values: Sequence[Column], centres: Centres) -> Column:
    """Position from 1 of the nearest centre, the first of equally near ones."""
    far = [sum(((v - c) * (v - c) for v, c in zip(values, centre, strict=True)), F.lit(0.0)) for centre in centres]
    # compared with their positions, so that each distance is computed once, in compiled code
    return F.array_min(F.array(*[F.struct(d.alias("far"), F.lit(k).alias("near")) for k, d in enumerate(far, 1)]))["near"]


def _first_centres(points: DataFrame, names: list[str], segments: int, sample: int, starts: int) -> Centres:
    different = points.count()
    if different <= segments:
        return [list(map(float, r)) for r in points.select(*names).collect()]
    share = min(1.0, sample / different)
    chance = F.pmod(F.xxhash64(*names), F.lit(1_000_000)) / 1_000_000
    features = VectorAssembler(inputCols=names, outputCol="features")
    rows = features.transform(points.filter(chance < share)).select("features", "rows").coalesce(1).persist()
    models = [KMeans(k=segments, seed=seed, weightCol="rows", maxIter=10).fit(rows) for seed in range(starts)]
    rows.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [list(map(float, centre)) for centre in best.clusterCenters()]


def with_segment(
    df: DataFrame,
    measures: Sequence[str],
    segments: int = 5,
    *,
    sample: int = 20_000,
    starts: int = 3,
    settling: int = 1_000_000,
    passes: int = 50,
    tolerance: float = 1e-2,
) -> DataFrame:
    """Add ``segment`` to ``df``: 1 for the segment with the most rows, and so on.

    Measures are scaled first.  The division is final when no centre moves by more
    than ``tolerance`` deviations.  In a larger table the centres first settle on about
    ``settling`` combinations, which leaves few passes over all of them.  There are
    fewer segments where there are fewer different rows.
    """
    columns = scaled(df, measures)
    names = [f"m{i}" for i in range(len(columns))]
    points = stored(
        df.select(*[c.alias(n) for c, n in zip(columns, names, strict=True)]).groupBy(*names).agg(F.count(F.lit(1)).alias("rows")),
        "segment_points",
    )
    if points.isEmpty():
        return df.withColumn("segment", F.lit(None).cast("int"))
    centres = _first_centres(points, names, segments, sample, starts)
    weighted = [F.sum(F.col(n) * F.col("rows")) / F.sum("rows") for n in names]
    sizes: dict[int, int] = {}
    tables = [points]
    if (different := points.count()) > 2 * settling:
        tables.insert(0, stored(points.sample(settling / different, seed=1), "segment_sample"))
    for table in tables:
        for _ in range(passes):
            near = nearest([F.col(n) for n in names], centres).alias("near")
            means = table.groupBy(near).agg(F.sum("rows"), *weighted).collect()  # one row for each segment
            sizes = {r[0]: r[1] for r in means}
            moved = 0.0
            for near, _, *mean in means:
                moved = max(moved, *(abs(a - b) for a, b in zip(mean, centres[near - 1], strict=True)))
                centres[near - 1] = mean
            if moved <= (tolerance if table is points else tolerance / 10):
                break
    order = sorted(range(1, len(centres) + 1), key=lambda k: (-sizes.get(k, 0), centres[k - 1]))
    return df.withColumn("segment", nearest(columns, [centres[k - 1] for k in order]))

"""Debtor segmentation using k-means on income, debt and debt burden."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    count,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from evenkeel.schema import CASE_KEY
from evenkeel.session import create_small_dataframe
from evenkeel.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("income_score", "debt_score", "burden_score")


def segment_debtors(
    cases: DataFrame, num_segments: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return each case's segment and distance to its centre, and each segment's size and centre.

    Segments are numbered from 1 in ascending order of income. Centres are the exact means of their assigned cases.
    """
    log_features = (F.log("net_income"), F.log("total_debt"), log1p("burden_pct"))
    points = _standardize(
        materialize(
            cases.select(
                *CASE_KEY,
                "band",
                *(col.alias(name) for col, name in zip(log_features, FEATURE_COLUMNS))
            )
        )
    )

    assigned_df, cluster_stats = _assign_clusters(
        points, _find_centres(points, num_segments, seed), num_segments
    )
    stats_by_income = sorted(cluster_stats, key=lambda row: row[2:])
    for segment_no, (_, size, *centre) in enumerate(stats_by_income, start=1):
        log.info(
            "segment %d has %d cases around %s",
            segment_no,
            size,
            dict(zip(FEATURE_COLUMNS, centre)),
        )
    centres_df = create_small_dataframe(
        cases.sparkSession,
        [
            (segment_no, *row[:2], row[2:])
            for segment_no, row in enumerate(stats_by_income, start=1)
        ],
        "segment_no int, nearest bigint, cases bigint, centre array<double>",
    )
    segmented_df = assigned_df.join(broadcast(centres_df), "nearest")
    return (
        segmented_df.select(
            *CASE_KEY,
            "band",
            "segment_no",
            _euclidean_distance(F.col("centre")).alias("centre_distance")
        ),
        centres_df.select(
            "segment_no",
            "cases",
            *(F.col("centre")[i].alias(name) for i, name in enumerate(FEATURE_COLUMNS))
        ),
    )


def _standardize(points: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and population standard deviation 1. Constant features become 0."""
    stats = points.agg(
        *(struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in FEATURE_COLUMNS)
    ).first()
    scaled_cols = {
        name: (F.col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, stats)
    }
    return points.withColumns(scaled_cols)


def _find_centres(points: DataFrame, num_segments: int, seed: int) -> list[list[float]]:
    if points.isEmpty():
        return [[0.0] * len(FEATURE_COLUMNS)]
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3)
    model = kmeans.fit(
        points.select(array_to_vector(array(*FEATURE_COLUMNS)).alias("features"))
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def _assign_clusters(
    points: DataFrame, centres: list[list[float]], num_segments: int
) -> tuple[DataFrame, list[Row]]:
    """Return the points with the index of their ``nearest`` centre, and each cluster's size and mean.

    Empty clusters are reseeded with the point furthest from its centre, until no cluster is empty or every point
    coincides with its centre.
    """
    while True:
        distances = array(*(_euclidean_distance(lit(centre)) for centre in centres))
        assigned_df = points.withColumn(
            "nearest", array_position(distances, array_min(distances))
        )
        cluster_stats = (
            assigned_df.groupBy("nearest")
            .agg(count("*"), *map(avg, FEATURE_COLUMNS))
            .take(num_segments)
        )
        if len(cluster_stats) in (0, num_segments):
            return assigned_df, cluster_stats
        max_distance, *furthest_point = points.agg(
            F.max(struct(array_min(distances), *FEATURE_COLUMNS))
        ).first()[0]
        if max_distance == 0:
            return assigned_df, cluster_stats
        centres = [*(centres[row.nearest - 1] for row in cluster_stats), furthest_point]


def _euclidean_distance(centre: Column) -> Column:
    return sqrt(
        sum((F.col(name) - centre[i]) ** 2 for i, name in enumerate(FEATURE_COLUMNS))
    )

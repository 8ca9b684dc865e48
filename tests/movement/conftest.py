import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame


def _sum_shuffle_metrics(node) -> Counter:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_shuffle_metrics(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _sum_shuffle_metrics(node.plan())
    node_counts, children = Counter(), node.children()
    if node_type == "ShuffleExchangeExec":
        node_counts.update(
            dict.fromkeys(
                node.schema().fieldNames(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        )
    return sum(
        (_sum_shuffle_metrics(children.apply(i)) for i in range(children.size())),
        node_counts,
    )


def _execute_and_measure_shuffles(df: DataFrame) -> Counter:
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _sum_shuffle_metrics(execution.executedPlan())


@pytest.fixture
def shuffled(spark, as_if_large):
    """Run an action and return its result and shuffled row counts per column, including shuffles for table writes."""

    def run(action) -> tuple[DataFrame, Counter]:
        df_class = type(spark.range(0))
        shuffle_counts = []
        original_write = df_class.write.fget

        def spy_write(df: DataFrame):
            # A stateful micro-batch can only be consumed once.
            if "repeats" not in df.columns:
                shuffle_counts.append(_execute_and_measure_shuffles(df))
            return original_write(df)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "write", property(spy_write))
            result_df = action()
        return result_df, sum(shuffle_counts, _execute_and_measure_shuffles(result_df))

    return run


def _get_scanned_tables(df: DataFrame) -> list[str]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = (
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName() == "LogicalRelation"
    )
    paths = (
        leaf.relation().location().rootPaths().head().toString() for leaf in relations
    )
    return [
        name
        for path in paths
        for name in re.findall(r"(\w+)(?:/rows/|\.parquet)", path)
    ]


@pytest.fixture
def scanned(spark, as_if_large):
    """Run an action and return its result and the number of times its queries scan each input or stored table."""

    def run(action) -> tuple[object, Counter]:
        df_class = type(spark.range(0))
        scanned_tables = []

        def track_scans(method):
            def wrapper(df: DataFrame):
                scanned_tables.extend(_get_scanned_tables(df))
                return method(df)

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "write", property(track_scans(df_class.write.fget)))
            for name in ("count", "collect", "toArrow"):
                patch.setattr(df_class, name, track_scans(getattr(df_class, name)))
            result = action()
        return result, Counter(scanned_tables)

    return run

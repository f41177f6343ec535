"""Compare the generic operators with brute-force implementations."""

from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadpace.operators import scans, slicing
from roadpace.operators.components import connected_components
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.percentiles import (
    nearest_rank,
    percentile,
    rank_values,
    value_count,
)
from roadpace.operators.random_walk import compute_pagerank
from roadpace.operators.shortest_paths import shortest_paths
from roadpace.operators.slicing import SLICE, split_oversized
from roadpace.sources.scratch import materialize

ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("aaaabc"), st.integers(0, 40), st.integers(-9, 9)),
    min_size=20,
    max_size=90,
)


@pytest.mark.usefixtures("tiny_slices")
class TestInSlices:
    @settings(max_examples=6, deadline=None, database=None, derandomize=True)
    @given(rows=ROWS_STRATEGY)
    def test_scans_match_sequential_reference(self, spark, rows):
        result = (
            build_ordered_groups(
                spark.createDataFrame(rows, "key string, time int, value int"),
                ["key"],
                ["time"],
            )
            .distinct(F.sum("value").alias("value"))
            # The filter leaves some slices short or empty.
            .transform(lambda df: df.filter(col("time") % 10 < 6))
            .scan(
                before=scans.lag("value"),
                after=scans.lead("value"),
                total=scans.group_sum("value"),
                so_far=scans.running_sum("value"),
                highest=scans.running_max("value"),
                recent=scans.last_n("value", 4),
            )
        )
        merged = [
            (*key, sum(row[2] for row in duplicates))
            for key, duplicates in groupby(sorted(rows), itemgetter(0, 1))
        ]
        expected = []
        for _, group_rows in groupby(
            (row for row in merged if row[1] % 10 < 6), itemgetter(0)
        ):
            group = list(group_rows)
            values = [row[2] for row in group]
            padded = [None, *values, None]
            for i, (row, running_sum) in enumerate(
                zip(group, accumulate(values), strict=True)
            ):
                prefix = values[: i + 1]
                expected.append(
                    (
                        *row,
                        padded[i],
                        padded[i + 2],
                        sum(values),
                        running_sum,
                        max(prefix),
                        prefix[::-1][:4],
                    )
                )
        assert sorted(result.rows().collect()) == expected

    def test_percentiles_are_exact(self, spark):
        rng = Random(1)
        groups = {
            "many": [rng.randint(0, 60) / 2 for _ in range(301)],
            "equal": [7.0] * 50,
            "one": [3.0],
        }
        rows = [
            (key, value) for key, values in groups.items() for value in [*values, None]
        ] + [("none", None)]
        result = rank_values(
            spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
        ).aggregate(
            [],
            value_count(),
            percentile("value", 0.5),
            percentile("value", 0.857),
            nearest_rank("value", 0.25),
        )
        actual = {key: stats for key, *stats in result.collect()}
        assert actual.pop("none") == [0, None, None, None]
        for key, values in groups.items():
            quartile = np.quantile(values, 0.25, method="inverted_cdf")
            assert actual[key] == pytest.approx(
                [len(values), *np.quantile(values, [0.5, 0.857]), quartile]
            )

    def test_scan_handles_cluster_scale_slice_count(self, spark, monkeypatch):
        monkeypatch.setattr(slicing, "SLICES_PER_PARTITION", slicing.MAX_SLICES)
        groups = build_ordered_groups(
            spark.range(400_000).selectExpr("id div 399000 AS key", "id"),
            ["key"],
            ["id"],
        )
        assert groups.split.sliced.agg(F.max(SLICE)).first()[0] > 100_000
        numbered_df = groups.scan(place=scans.running_sum(lit(1))).rows()
        assert numbered_df.filter("place = id % 399000 + 1").count() == 400_000


def test_hot_key_is_split_evenly_despite_skewed_timestamps(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id % 9973) AS key", "id % 2 * id AS time", "id"
    )
    split = split_oversized(df, ["key"], ["time", "id"])
    sizes = [size for _, size in split.sliced.groupBy(SLICE).count().collect()]
    assert sum(sizes) == 500_000
    assert max(sizes) < 100_000
    assert split.whole.count() == 1_000_000


def test_balanced_groups_are_not_split(spark):
    assert (
        split_oversized(
            spark.range(500_000).selectExpr("id % 997 AS key", "id"), ["key"], ["id"]
        ).sliced
        is None
    )


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (901, 900),
        (900, 901),
    ]
    actual = dict(
        connected_components(
            materialize(spark.createDataFrame(edges, "a long, b long"))
        ).collect()
    )
    assert actual == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([500, *range(100, 200)], 100),
        900: 900,
        901: 900,
    }


def test_shortest_paths_minimize_length_then_hop_count(spark):
    edges = [
        *((node, node + 1, 10) for node in range(11)),
        (0, 2, 20),
        (0, 11, 111),
        (3, 3, 1),
    ]
    actual = shortest_paths(
        spark.createDataFrame(edges, "source long, target long, length long"), 12
    ).collect()
    assert sorted(actual) == [
        (a, b, 10 * (b - a), b - a - (a == 0 and b >= 2))
        for a in range(12)
        for b in range(a + 1, 12)
    ]


@pytest.mark.parametrize("roads", [1, 300])
def test_pagerank_handles_dangling_nodes_in_small_and_large_graphs(spark, roads):
    edges = materialize(
        spark.range(roads).selectExpr(
            "2 * id AS source", "2 * id + 1 AS target", "5 AS weight"
        )
    )
    expected = {node: (0.6 if node % 2 else 0.4) / roads for node in range(2 * roads)}
    assert dict(compute_pagerank(edges, damping=0.5).collect()) == pytest.approx(
        expected
    )

"""Tests for source mixing: target allocation, min-cost flow (checked by brute force) and document sampling."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from roadpace.llm.mixing import mix_sources, assign_round_robin_weights, source_mix
from roadpace.llm.quota_flow import (
    STEPS_PER_EPOCH,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, generate_text, table


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        {"a": 5, "b": 2, "c": 1, None: 2},
        {"a": 30, "b": 300, "c": 900, None: 3000, "e": 9},
        1000,
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 670 / 3, None: 1340 / 3, "e": 0}
    )


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng, epochs = Random(seed), 2
    subsets = [subset for count in (1, 2, 3) for subset in combinations("abc", count)]
    sizes = {pattern: rng.randint(1, 6) for pattern in rng.sample(subsets, 3)}
    quotas = {source: rng.randint(0, 9) for source in "abc"}

    def compute_objective(supplies):
        steps = range(epochs * STEPS_PER_EPOCH)
        usage = zip(sizes.values(), supplies, strict=True)
        step_costs = (
            max(0, words - size * step // STEPS_PER_EPOCH)
            for size, words in usage
            for step in steps
        )
        return -sum(supplies), sum(step_costs)

    def is_feasible(supplies):
        allocation = dict(zip(sizes, supplies, strict=True))
        constraints = (
            (
                sum(allocation[p] for p in sizes if set(p) <= set(s)),
                sum(map(quotas.get, s)),
            )
            for s in subsets
        )
        return all(supplied <= capacity for supplied, capacity in constraints)

    flows = solve_min_cost_flow(sizes, quotas, epochs)
    assert all(set(flow) <= set(pattern) for pattern, flow in flows.items())
    assert sum(flows.values(), Counter()) <= Counter(quotas)
    candidates = product(*(range(epochs * size + 1) for size in sizes.values()))
    assert compute_objective([flow.total() for flow in flows.values()]) == min(
        map(compute_objective, filter(is_feasible, candidates))
    )


def test_each_source_is_within_tolerance_of_its_target(spark, medium_dir):
    mixed = source_mix(spark, medium_dir).toPandas().sort_values("doc_id")
    assert list(mixed["size"]) == [
        len(text.split()) for text in table(medium_dir, "documents").text
    ]
    assert set(mixed.taken / mixed["size"]) <= {0, 1, 2, 3}
    sources = mixed.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    weights = [(5, 2, 1)[rank % 3] for rank in range(len(sources))]
    assert list(sources.source_size) == list(sources["size"])
    assert list(sources.target) == pytest.approx(
        [mixed["size"].sum() * w / sum(weights) for w in weights]
    )
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.01)


@pytest.fixture(scope="module")
def overlapping(spark):
    patterns = [["news"], ["news", "science"], ["science"], ["news"]]
    rows = [(n, generate_text(n, 20 + n % 30), patterns[n % 4]) for n in range(800)]
    return spark.createDataFrame(rows, "doc_id long, text string, topics array<string>")


def test_assigns_multi_source_documents_to_minimize_repetition(overlapping):
    mix = mix_sources(overlapping, {"news": 1, "science": 3}, col("topics"))
    sampled = mix.documents().withColumn("words", F.size(split("text", " "))).toPandas()
    targets = {row.source: row.target for row in mix.quotas.collect()}
    assert dict(sampled.groupby("drawn_for").words.sum()) == pytest.approx(
        targets, rel=0.01
    )
    assert set(sampled[sampled.doc_id % 4 == 1].drawn_for) == {"science"}
    assert sampled.epoch.max() == 2
    assert not sampled.duplicated(["doc_id", "epoch"]).any()


def test_sampling_depends_on_seed_but_not_partitioning(overlapping):
    def sample_documents(docs, seed):
        return (
            mix_sources(docs, {"news": 1, "science": 1}, col("topics"), 0.5, seed=seed)
            .documents()
            .drop("topics")
        )

    baseline = sample_documents(overlapping, 1)
    assert_same_rows(sample_documents(overlapping.repartition(5), 1), baseline)
    assert set(sample_documents(overlapping, 2).collect()) != set(baseline.collect())


def test_handles_edge_case_rows(odd_docs):
    weights = assign_round_robin_weights(odd_docs)
    assert weights == {"books": 5, "web": 2, "é": 1, None: 5}
    mix = mix_sources(odd_docs, weights)
    draws = mix.decisions.select(
        "row.doc_id", "row.source", "size", F.size("draws")
    ).collect()
    assert len(draws) == len(EDGE_CASE_ROWS)
    copy_counts = [
        (doc_id, copies)
        for doc_id, source, size, copies in draws
        if source != "web" or not size
    ]
    expected = [
        (1, 0),
        (2, 0),
        (3, 0),
        (None, 0),
        (4, 3),
        (7, 3),
        (7, 3),
        (10, 3),
        (-11, 3),
    ]
    assert sort_rows(copy_counts) == sort_rows(expected)
    assert mix.documents().columns == [*odd_docs.columns, "drawn_for"]
    assert mix.documents().where("doc_id = 4").select("size", "epoch").collect() == [
        ("own size", n) for n in (1, 2, 3)
    ]


def test_handles_empty_input(no_docs):
    assert (
        mix_sources(no_docs, assign_round_robin_weights(no_docs)).documents().isEmpty()
    )

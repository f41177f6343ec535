"""End-to-end pipeline tests, run stage by stage on a corpus with rows for each filter to remove."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, split

import corpus_pipeline
from roadpace.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    mutate_text,
    create_df,
    generate_text,
    get_removed_ids,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(999, 40)
CLEAN = [
    (100 + n, generate_text(100 + n, 150 + n), "en", ("blog", "news", "web")[n % 3])
    for n in range(120)
]
JUNK, COPY, NEAR_COPY, LEAK = range(300, 304)
INJECTED_ROWS = [
    (JUNK, " $$$ ".join(generate_text(1, 150).split()), "en", "web"),
    (COPY, CLEAN[0][1], "en", "web"),
    (NEAR_COPY, mutate_text(CLEAN[1][1], 2, 1), "en", "web"),
    (
        LEAK,
        f"{generate_text(2, 100)} {BENCHMARK_ITEM} {generate_text(3, 100)}",
        "en",
        "web",
    ),
]


def write_data_dir(spark, data_dir, rows):
    docs = with_conflicting_columns(create_df(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.filter(col("doc_id").between(100, 180)).select(
        "doc_id", lit(1).alias("quality")
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_mix_matches_weights(spark, tmp_path):
    short_edge_case_rows = [
        row for row in EDGE_CASE_ROWS if row[0] in (1, 2, 3, 7, 8, 10, None)
    ]
    data_dir = write_data_dir(
        spark, tmp_path, CLEAN + INJECTED_ROWS + short_edge_case_rows
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = {}
    *filters, (_, mix) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_docs = materialize(stage(spark, docs, data_dir))
        removed_ids[name], docs = (
            set(get_removed_ids(docs, filtered_docs)),
            filtered_docs,
        )
    assert removed_ids == {
        "quality": {JUNK, 1, 2, 3, None},
        "exact_dedup": {100, 7},
        "near_dedup": {NEAR_COPY},
        "decontamination": {LEAK},
    }
    word_counts = dict(
        mix(spark, docs, data_dir)
        .groupBy("source")
        .agg(F.sum(size(split("text", " "))))
        .collect()
    )
    assert word_counts["blog"] / word_counts["news"] == pytest.approx(5 / 2, rel=0.05)
    assert word_counts["blog"] / word_counts["web"] == pytest.approx(5, rel=0.05)
    assert word_counts[None] == 3 * 80


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    mixed = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows))
    assert mixed.filter("doc_id = 5").count() == bool(rows)

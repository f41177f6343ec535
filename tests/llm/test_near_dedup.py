"""Tests for near-duplicate detection against a brute-force all-pairs reference, and for SetSketch properties."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from roadpace.llm import linking, near_dedup, near_links
from roadpace.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicates,
)
from roadpace.llm.setsketch import JointLikelihood, merge, build_sketches
from tests.llm.samples import (
    documents,
    mutate_text,
    sort_rows,
    generate_text,
    get_removed_ids,
    table,
)


def brute_force_near_duplicates(texts, shingle_size=5, threshold_percent=75):
    def get_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    inverted_index = defaultdict(list)
    labels = np.arange(len(texts))
    for current_id, shingles in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            match_id for shingle in shingles for match_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                labels[labels == max(labels[[current_id, other_id]])] = min(
                    labels[[current_id, other_id]]
                )
        for shingle in shingles:
            inverted_index[shingle].append(current_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels.tolist())
    ]


def collect_near_duplicates(spark, texts, *parameters):
    return sorted(
        find_near_duplicates(documents(spark, texts), *parameters).drop("key").collect()
    )


def make_near_duplicate_texts():
    """Generate clusters with pairs above and below the similarity threshold, a long chain and very short texts."""
    texts = [
        mutate_text(generate_text(group, 120 + seed % 9), seed % 7, seed)
        for group in range(3)
        for seed in range(70)
    ]
    chain = generate_text(9, 900).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 800, 10)]
    unique_words = [f"w{number}" for number in range(104)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[-78:]),
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    Random(1).shuffle(texts)
    return texts


def test_matches_brute_force_on_sample_corpus(spark, medium_dir):
    expected = brute_force_near_duplicates(
        list(table(medium_dir, "documents").sort_values("doc_id").text)
    )
    assert sorted(near_duplicate_groups(spark, medium_dir).collect()) == expected


@pytest.mark.parametrize("parameters", [(5, 75), (2, 90)])
def test_matches_brute_force_near_similarity_threshold(spark, parameters):
    assert collect_near_duplicates(
        spark, make_near_duplicate_texts(), *parameters
    ) == brute_force_near_duplicates(make_near_duplicate_texts(), *parameters)


def test_oversized_buckets_and_tiled_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 6)
    monkeypatch.setattr(near_links, "TILE_ROWS", 12)
    monkeypatch.setattr(near_links, "ROWS_PER_PIVOT", 4)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 100)
    assert collect_near_duplicates(
        spark, make_near_duplicate_texts()
    ) == brute_force_near_duplicates(make_near_duplicate_texts())


def test_resolves_large_clusters_without_cross_tile_comparisons(spark, monkeypatch):
    captured = []
    original_fn = near_links._cells_across_tiles
    monkeypatch.setattr(
        near_links,
        "_cells_across_tiles",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    near_duplicates = [
        mutate_text(generate_text(1, 150), 1, seed) for seed in range(2000)
    ]
    templated = [
        f"{generate_text(2, 100)} {mutate_text(generate_text(3, 20), 20, seed)}"
        for seed in range(2000)
    ]
    assert [
        row.component_id
        for row in collect_near_duplicates(spark, near_duplicates + templated)
    ] == [0] * 2000 + list(range(2000, 4000))
    assert all(cells.isEmpty() for cells in captured)


def test_links_per_document_stay_bounded_regardless_of_shared_bands(spark, monkeypatch):
    link_counts = []
    original_fn = near_dedup._plausible_links

    def record_link_count(*args):
        links = original_fn(*args)
        link_counts.append(links.distinct().count())
        return links

    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 50)
    monkeypatch.setattr(near_dedup, "_plausible_links", record_link_count)
    near_duplicates = [
        f"{generate_text(1, 150)} ending{number}" for number in range(300)
    ]
    assert collect_near_duplicates(
        spark, near_duplicates
    ) == brute_force_near_duplicates(near_duplicates)
    assert len(near_duplicates) <= link_counts[0] < 5 * len(near_duplicates)


def test_handles_edge_case_rows(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    rows_with_id = [
        (row.doc_id, row.component_id, row.kept)
        for row in rows
        if row.doc_id is not None
    ]
    expected = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 8, 8, -11)
    ] + [(10, 7, False)]
    assert sort_rows(rows_with_id) == sort_rows(expected)
    assert sorted((row.n_shingles, row.kept) for row in rows if row.doc_id is None) == [
        (0, True),
        (66, True),
    ]
    assert get_removed_ids(odd_docs, drop_near_duplicates(odd_docs)) == [10]


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def compute_sketches(*sets):
    return build_sketches(np.concatenate(sets), np.array(list(map(len, sets))))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    first, second, union, empty = compute_sketches(
        elements[:3], elements[1:], elements, elements[:0]
    )
    assert np.array_equal(merge(first, second), union)
    assert np.array_equal(merge(first, empty), first)


@pytest.mark.parametrize(
    ("only_first", "shared", "only_second"), [(50, 300, 50), (1, 3, 0), (300, 200, 500)]
)
def test_joint_estimate_is_unbiased_and_as_precise_as_minhash(
    only_first, shared, only_second
):
    total = only_first + shared + only_second
    unions = np.random.default_rng(2).integers(0, 2**64, (300, total), np.uint64)
    first = unions[:, : only_first + shared]
    second = unions[:, only_first:]
    sizes = (np.full(len(unions), side.shape[1]) for side in (first, second))
    estimates = JointLikelihood(
        compute_sketches(*first), compute_sketches(*second), *sizes
    ).estimate()
    jaccard = shared / total
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() <= 1.1 * np.sqrt(jaccard * (1 - jaccard) / 255)

"""Compare the iterative queries with single-machine dense matrix implementations."""

from itertools import combinations, product

import numpy as np

from roadpace.quality.matrix import distance_gap_fill
from roadpace.traffic.network import (
    flow_matrix_balancing,
    site_flow_rank,
    traffic_zones,
)
from tests.compare import run_sql_definition, run_sql


def build_leg_matrix(data_dir):
    counts = run_sql_definition("leg_counts", data_dir)
    sites = sorted({*counts.from_site, *counts.to_site})
    matrix = counts.pivot(index="from_site", columns="to_site", values="legs").reindex(
        index=sites, columns=sites
    )
    return sites, matrix.fillna(0).to_numpy()


def test_gap_fill_matches_floyd_warshall(spark, either_dir):
    distances = run_sql_definition("road_distances", either_dir).dropna(subset="metres")
    edges = {
        (row[:2], row[2:4]): int(row[4])
        for row in distances.itertuples(index=False, name=None)
    }
    nodes = sorted({node for pair in edges for node in pair})
    metres = np.array([[edges.get((a, b), 0) for b in nodes] for a in nodes])
    cost = np.where(metres > 0, metres * 1000 + 1, np.inf)
    for via in range(len(nodes)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via]])
    expected = [
        (*a, *b, *divmod(int(cost[i, j]), 1000))
        for (i, a), (j, b) in product(enumerate(nodes), repeat=2)
        if a != b and (a, b) not in edges and np.isfinite(cost[i, j])
    ]
    assert expected
    assert sorted(distance_gap_fill(spark, either_dir).collect()) == expected


def test_flow_rank_matches_pagerank_stationary_distribution(spark, either_dir):
    sites, legs = build_leg_matrix(either_dir)
    outflow = legs.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0, legs / np.maximum(outflow, 1), 1 / len(sites)
    )
    expected = np.linalg.solve(
        np.eye(len(sites)) - 0.85 * transition_matrix.T,
        np.full(len(sites), 0.15 / len(sites)),
    )
    ranks = np.array(sorted(site_flow_rank(spark, either_dir).collect()))
    np.testing.assert_allclose(
        ranks.T, [sites, legs.sum(axis=0), legs.sum(axis=1), expected], rtol=1e-9
    )


def test_balanced_flows_match_iterative_proportional_fitting(spark, either_dir):
    sites, legs = build_leg_matrix(either_dir)
    volumes = (
        run_sql_definition("site_readings", either_dir)
        .drop_duplicates(["lane_id", "seen_at"])
        .site_id.value_counts()
    )
    factor = (
        volumes
        / run_sql_definition("vehicle_sightings", either_dir).site_id.value_counts()
    )[sites].to_numpy()
    flow = legs.astype(float)
    for _ in range(20):
        flow *= (factor * legs.sum(axis=1) / np.maximum(flow.sum(axis=1), 1e-300))[
            :, None
        ]
        flow *= factor * legs.sum(axis=0) / np.maximum(flow.sum(axis=0), 1e-300)
    expected = [
        (sites[i], sites[j], legs[i, j], flow[i, j]) for i, j in np.argwhere(legs)
    ]
    np.testing.assert_allclose(
        sorted(flow_matrix_balancing(spark, either_dir).collect()), expected, rtol=1e-9
    )


def test_zone_modularity_beats_regions_and_is_locally_optimal(spark, either_dir):
    sites, legs = build_leg_matrix(either_dir)
    weights = (legs + legs.T) / (2 * legs.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    actual_sites, site_legs, zones = np.array(
        sorted(traffic_zones(spark, either_dir).collect())
    ).T
    assert list(actual_sites) == sites
    assert list(site_legs) == list((legs + legs.T).sum(axis=0))
    assert all(actual_sites[zones == zone].min() == zone for zone in zones)

    regions = (
        run_sql("SELECT id, regiao_id FROM sites", either_dir)
        .to_pandas()
        .set_index("id")
        .regiao_id
    )
    assert compute_modularity(zones) >= compute_modularity(
        regions.reindex(sites).fillna(-1).to_numpy()
    )
    moves = (
        np.where(actual_sites == site, zone, zones)
        for site, zone in product(sites, set(zones))
    )
    merges = (np.where(zones == a, b, zones) for a, b in combinations(set(zones), 2))
    assert (
        max(map(compute_modularity, [*moves, *merges]))
        <= compute_modularity(zones) + 0.001
    )

"""Test cross-book and cross-episode operators against brute-force reference implementations."""

import heapq
import random
from itertools import combinations

import numpy as np
import pytest

from spreadlake.operators import comovement, currencies, graphs, similarity
from spreadlake.operators.quotes import filter_valid_observations, build_spread_series
from tests.support import (
    BASE_EPOCH_S,
    make_df,
    sort_rows,
    quote,
    series,
    make_spread_df,
    collect_sorted,
)

LEVELS_SCHEMA = "book STRING, minute BIGINT, level DOUBLE"


def generate_levels() -> dict[str, dict[int, float]]:
    rng = np.random.default_rng(1)
    latent_factors = rng.normal(size=(4, 600))
    books = {
        f"b{i:02}": {
            minute: round(5 + latent_factors[i % 4, minute] + rng.normal() * i / 30, 2)
            for minute in range(600)
            if rng.random() < (0.8 if i % 5 else 0.02)
        }
        for i in range(36)
    }
    books["flat"] = dict.fromkeys(range(600), 0.1)
    books["flat_where_shared"] = dict.fromkeys(range(600), 0.1) | dict.fromkeys(
        range(700, 1_400), 1e6
    )
    books["faint"] = {m: 0.1 + latent_factors[0, m] / 1e4 for m in range(600)}
    books["faint"] |= dict.fromkeys(range(2_000, 2_700), 1e6)
    return books


def reference_correlations(
    books: dict[str, dict[int, float]], min_correlation: float
) -> list[tuple]:
    pairs = []
    for a, b in combinations(sorted(books), 2):
        minutes = books[a].keys() & books[b].keys()
        x, y = ([books[book][minute] for minute in minutes] for book in (a, b))
        if len(minutes) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
            pairs.append((a, b, len(minutes), np.corrcoef(x, y)[0, 1]))
    return [pair for pair in pairs if round(pair[3], 9) >= min_correlation]


def make_levels_df(spark, books: dict[str, dict[int, float]]):
    rows = (
        (book, BASE_EPOCH_S + 60 * minute, level)
        for book, levels in books.items()
        for minute, level in levels.items()
    )
    return make_df(spark, rows, LEVELS_SCHEMA)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("books_per_tile", [7, 500])
def test_correlations_match_reference_for_any_tile_size(spark, books_per_tile):
    books = generate_levels()
    actual = collect_sorted(
        comovement.compute_book_correlations(
            make_levels_df(spark, books), books_per_tile=books_per_tile
        )
    )
    expected = reference_correlations(books, 0.5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-9
    )


def test_correlation_shuffle_scales_linearly_with_minutes(spark):
    def count_shuffle_records(n_minutes: int) -> int:
        books = {
            f"b{i}": {m: float(m * i % 7) for m in range(n_minutes)}
            for i in range(1, 7)
        }
        pairs_df = comovement.compute_book_correlations(
            make_levels_df(spark, books), books_per_tile=2
        )
        pairs_df.collect()
        stage = pairs_df._jdf.queryExecution().executedPlan().executedPlan()
        while stage.nodeName() != "ShuffleQueryStage":
            stage = (
                stage.plan()
                if stage.nodeName() == "ResultQueryStage"
                else stage.children().head()
            )
        return stage.plan().metrics().apply("shuffleRecordsWritten").value()

    assert count_shuffle_records(4_800) == 10 * count_shuffle_records(480)


def test_comoving_groups_are_connected_components_of_correlated_pairs(spark):
    books = generate_levels()
    edges = [pair[:2] for pair in reference_correlations(books, 0.8)]
    labels = reference_connected_components(books, edges)
    expected = [
        (
            book,
            group,
            list(labels.values()).count(group),
            sum(book in edge for edge in edges),
        )
        for book, group in labels.items()
    ]
    assert collect_sorted(
        comovement.find_comoving_groups(make_levels_df(spark, books))
    ) == sort_rows(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(300, 400))]
    edges += [(500, 501), (501, 500), (500, 500)]
    result_df = graphs.connected_components(
        make_df(spark, edges, "source INT, target INT")
    )
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(3)
    nodes = ["home", *(f"c{i:02}" for i in range(40))]
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.choice([0, 0, 1, 2, 9]))
        for _ in range(70)
    ]
    edges.append(("island", "rock", 1))
    shortest_paths, heap = {}, [(0, 0, "", "home")]
    while heap:
        cost, hops, next_hop, node = heapq.heappop(heap)
        if node not in shortest_paths:
            shortest_paths[node] = (node, cost, hops, next_hop)
            for a, b, weight in edges:
                if node in (a, b):
                    heapq.heappush(
                        heap, (cost + weight, hops + 1, node, a if node == b else b)
                    )
    del shortest_paths["home"]
    result_df = graphs.find_shortest_paths(
        make_df(spark, edges, "source STRING, target STRING, cost BIGINT"), "home"
    )
    assert collect_sorted(result_df) == sort_rows(shortest_paths.values())


def test_conversion_requires_valid_book_name_and_minimum_row_count(spark):
    spreads = {
        "a_pel": 0.5,
        "pel_b": 0.125,
        "a_b": -0.3,
        "c_d_pel": 0.1,
        "_pel": 0.1,
        "x_y": 0.1,
    }
    rows = [quote(0, book, spread) for book, spread in spreads.items()] * 60 + [
        quote(0, "rare_pel")
    ] * 59
    result_df = currencies.find_cheapest_conversion(
        filter_valid_observations(make_spread_df(spark, rows)), "pel"
    )
    assert collect_sorted(result_df) == [("a", 13, 2, "b"), ("b", 13, 1, "pel")]


def test_conversion_handles_extreme_spreads(spark):
    spreads = {"a_pel": 2e13, "b_a": 2e13, "b_pel": 1e300, "x_y": 1e300}
    rows = [quote(0, book, spread) for book, spread in spreads.items()] * 60
    result_df = currencies.find_cheapest_conversion(
        filter_valid_observations(make_spread_df(spark, rows)), "pel"
    )
    assert collect_sorted(result_df) == [
        ("a", 2 * 10**15, 1, "pel"),
        ("b", 4 * 10**15, 2, "a"),
    ]


def test_episode_shape_is_max_spread_per_slice_divided_by_threshold(spark):
    spreads = {0: 2.0, 15: 4.0, 59: 1.5, 100: 3.0}
    rows = [
        quote(second, book, spreads.get(second, 0.5))
        for book in ("a", "off")
        for second in range(130)
    ]
    thresholds_df = make_df(
        spark, [("a", 1.0), ("off", 0.0)], "book STRING, threshold DOUBLE"
    )
    shapes_df = similarity.compute_episode_shapes(
        build_spread_series(make_spread_df(spark, rows)), thresholds_df
    )
    assert collect_sorted(shapes_df) == [
        ("a", BASE_EPOCH_S, [2.0, 4.0, 0.5, 0.5, 0.5, 1.5]),
        ("a", BASE_EPOCH_S + 59, [1.5, 0.5, 0.5, 0.5, 3.0, 0.5]),
    ]


@pytest.mark.parametrize("cell_rows", [16, 5_000])
def test_nearest_earlier_episodes_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(4)
    shapes = rng.lognormal(size=(900, 6)).round(1)
    shapes[:300] = 1.5
    seconds = rng.integers(0, 400, 900)
    rows = [
        (f"b{i}", BASE_EPOCH_S + int(seconds[i]), shapes[i].tolist())
        for i in range(900)
    ]
    episodes_df = make_df(
        spark, rows, "book STRING, second BIGINT, shape ARRAY<DOUBLE>"
    )
    actual = collect_sorted(
        similarity.find_nearest_earlier_episodes(episodes_df, cell_rows=cell_rows)
    )

    distances = np.linalg.norm(shapes[:, None] - shapes, axis=2)
    expected = sorted(
        (f"b{i}", rank, distance)
        for i in range(900)
        for rank, distance in enumerate(
            np.sort(distances[i, seconds < seconds[i]])[:3], 1
        )
    )
    assert [(row[0], row[2]) for row in actual] == [row[:2] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[2] for row in expected])
    for book, second, _, neighbor_book, neighbor_second, distance in actual:
        assert neighbor_second < second
        assert distance == pytest.approx(
            distances[int(book[1:]), int(neighbor_book[1:])]
        )


def test_episode_index_prunes_cells_and_bounds_approximation_error(spark):
    rng = np.random.default_rng(6)
    rows = [
        (f"b{i}", BASE_EPOCH_S + i, shape.tolist())
        for i, shape in enumerate(rng.random((4_096, 2)))
    ]
    episodes_df = make_df(
        spark, rows, "book STRING, second BIGINT, shape ARRAY<DOUBLE>"
    )
    probe_counts = [
        count
        for _, count in similarity.EpisodeIndex(episodes_df, 3, 16)
        .visits()
        .groupBy("book")
        .count()
        .collect()
    ]
    assert max(probe_counts) < 256 / 3 and sum(probe_counts) < 8 * len(rows)

    exact, approximate = (
        np.array(
            collect_sorted(
                similarity.find_nearest_earlier_episodes(
                    episodes_df, 3, 16, tolerance
                ).select("first_ts", "place", "distance")
            )
        )
        for tolerance in (0, 0.1)
    )
    assert (approximate[:, :2] == exact[:, :2]).all() and (
        approximate[:, 2] <= 1.1 * exact[:, 2]
    ).all()


def test_lead_lag_correlation_peaks_at_true_lag(spark):
    lead_spreads = np.random.default_rng(5).random(300).tolist()
    points = [("lead", second, spread) for second, spread in enumerate(lead_spreads)]
    points += [
        ("follower", second + 5, spread)
        for second, spread in enumerate(lead_spreads[:200])
    ]
    result_df = comovement.compute_lead_lag(series(spark, points)).filter(
        "correlation > 0.99"
    )
    assert collect_sorted(result_df.select("book", "lag_s", "lead_book")) == [
        ("follower", 5, "lead"),
        ("lead", 0, "lead"),
    ]

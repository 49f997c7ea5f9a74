"""Tests for graph algorithms, using a pure-Python breadth-first search as the reference."""

import random
from collections import defaultdict

import pytest

from docketlake.operators import filer_network, graph
from docketlake.queries.filers import registry_affiliates
from docketlake.schemas import LONG, build_schema
from docketlake.sources.tables import create_local_dataframe
from tests.expected import to_multiset, fetch_sql_rows
from tests.rows import filer, make_filing, make_dataframe


def breadth_first_search(groups, sources):
    """Map each reachable node to (hop count, nearest source), breaking ties by lowest source ID."""
    neighbours = defaultdict(set)
    for group in groups:
        for member in group:
            neighbours[member].update(group)
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            (neighbour, (hops + 1, source))
            for node, (hops, source) in frontier.items()
            for neighbour in neighbours[node] - visited.keys()
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited = visited | frontier
    return visited


def find_affiliates_by_bfs(groups, registered_ciks):
    reachable = breadth_first_search(groups, registered_ciks)
    return to_multiset(
        (node, hops, source) for node, (hops, source) in reachable.items() if hops
    )


@pytest.fixture(scope="module")
def tangle():
    """Return node groups forming sparse edges, a long shuffled path, a cycle, a ladder and cliques."""
    rng = random.Random(11)
    path_nodes = rng.sample(range(1000, 1300), 300)
    return [
        *(rng.sample(range(1, 300), 2) for _ in range(200)),
        *map(list, zip(path_nodes, path_nodes[1:])),
        [1, path_nodes[0]],
        *([2000 + n, 2000 + (n + 1) % 9] for n in range(9)),
        *([3000 + n, 3000 + n + step] for n in range(12) for step in (1, 2)),
        *(rng.sample(range(1, 400), size) for size in (3, 3, 4, 40)),
    ]


def test_connected_components_match_bfs(spark, tangle):
    edges = [(group[0], member) for group in tangle for member in group]
    expected = {}
    for node in sorted({member for group in tangle for member in group}):
        if node not in expected:
            expected |= dict.fromkeys(breadth_first_search(tangle, [node]), node)
    components_df = graph.connected_components(
        create_local_dataframe(spark, edges, build_schema(a=LONG, b=LONG))
    )
    assert to_multiset(components_df) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_registry_affiliates_match_bfs(spark, tangle):
    registered_ciks = [1, 5, 9, 77, 2003, 3000, 9999]
    records = [
        make_filing(group_id, cik=str(member))
        | {"accession_number": f"shared-{group_id}"}
        for group_id, group in enumerate(tangle)
        for member in group
    ]
    placeholders = [
        make_filing(0, cik=cik, accession_number="0000000000-00-0")
        for cik in ("1", "5000")
    ]
    affiliates_df = filer_network.find_registry_affiliates(
        make_dataframe(spark, "filings", records + placeholders),
        make_dataframe(
            spark,
            "filers",
            [*map(filer, registered_ciks), filer(2, cik="01"), filer(3, cik=None)],
        ),
    )
    assert to_multiset(affiliates_df) == find_affiliates_by_bfs(tangle, registered_ciks)


@pytest.mark.parametrize("folder", ["sample_tables", "odd_tables", "empty_tables"])
def test_registry_affiliates_query_matches_bfs(request, spark, folder):
    tables_dir = request.getfixturevalue(folder)
    links = fetch_sql_rows(tables_dir, "FROM ${filer_links}")
    ciks = fetch_sql_rows(
        tables_dir, "SELECT cik FROM filers WHERE regexp_full_match(cik, '[0-9]{1,10}')"
    )
    expected = find_affiliates_by_bfs(links, [int(cik) for (cik,) in ciks])
    assert to_multiset(registry_affiliates(spark, tables_dir)) == expected

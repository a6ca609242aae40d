"""Tests that graph algorithms are exact and do not need one iteration per hop on long chains."""

import random

import pytest

from ratebook.operators import graphs
from ratebook.operators.discovery import compute_crawl_depths
from ratebook.schemas import SITE_PAGES
from tests.helpers import assert_rows_equal, create_dataframe


@pytest.fixture
def stored_tables(monkeypatch) -> list:
    materialized_dfs = []
    original_materialize = graphs.materialize

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_and_record)
    return materialized_dfs


def test_shortest_depths_on_long_chain_with_shortcut(spark, stored_tables):
    length = 2000
    nodes_df = spark.range(length + 2).selectExpr("id AS node", "id = 0 AS is_root")
    chain_edges = [(n, n + 1) for n in range(length - 1)]
    unreachable_edges = [(length, length + 1), (length + 1, length), (length, 5)]
    edges = [
        *chain_edges,
        *((b, a) for a, b in chain_edges),
        (3, length - 1),
        (7, 7),
        *unreachable_edges,
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    depths_df = graphs.compute_shortest_depths(
        nodes_df, edges_df.selectExpr("*", "source AS position")
    )
    expected = [(n, min(n, 4 + length - 1 - n)) for n in range(length)]
    assert_rows_equal(depths_df, [*expected, (length, None), (length + 1, None)])
    assert len(stored_tables) < 30


def test_crawl_depths_on_chain_of_detail_pages(spark, stored_tables):
    def make_page(page_id: int, url_path: object, page_kind: str) -> tuple:
        links = f'<a href="{page_id + 1}"><a href="{page_id - 1}">'
        return page_id, f"https://fees.example/{url_path}", page_kind, None, links

    pages = [
        make_page(0, "page=0", "index"),
        *(make_page(n, n, "detail") for n in range(1, 201)),
    ]
    depths_df = compute_crawl_depths(create_dataframe(spark, SITE_PAGES, pages)).select(
        "url", "depth"
    )
    assert_rows_equal(depths_df, [(url, page_id) for page_id, url, *_ in pages])
    assert len(stored_tables) < 15


def test_connected_components_of_shuffled_chains(spark, stored_tables):
    node_ids = random.Random(0).sample(range(1000), 1000)
    chains = [node_ids[:700], node_ids[700:998], node_ids[998:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows_equal(components_df, expected)
    assert len(stored_tables) < 30

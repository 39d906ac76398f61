"""Connected components on long chains, with and without the single-task finish."""

import random

import pytest

from starmart.operators.graph import connected_components
from starmart.operators.names import hotel_name_components


@pytest.mark.parametrize("limit", [1_000_000, 200])
def test_shuffled_chain_is_one_component(spark, limit):
    nodes = list(range(3000))
    random.Random(5).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(9001, 9000), (9001, 9001), (9002, 9001), (9005, 9005), (None, 1)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df, limit).collect()}
    assert {got[n] for n in nodes} == {0}
    assert got[9002] == got[9001] == got[9000] == 9000


def test_stars_alone_settle_every_component(spark):
    edges = [(a, a + 10) for a in range(0, 300, 1) if a % 50 < 40] + [(7, 7)]
    df = spark.createDataFrame(edges, "u long, v long")
    whole = {r.node: r.component for r in connected_components(df).collect()}
    stars = {r.node: r.component for r in connected_components(df, 0).collect()}
    assert {k: v for k, v in whole.items() if k in stars} == stars


def test_no_edges_give_no_components(spark):
    empty = spark.createDataFrame([], "u long, v long")
    assert connected_components(empty).collect() == []
    assert connected_components(spark.createDataFrame([(None, 1)], "u long, v long")).collect() == []


def test_hotel_names_without_close_ones_stay_alone(spark):
    rows = [("A", "Lotus Bay"), ("A", "Pine Hill Lodge"), ("B", "Lotus Bay")]
    found = hotel_name_components(spark.createDataFrame(rows, "city string, hotel_name string"))
    assert {tuple(r) for r in found.collect()} == {(city, name, name, 1) for city, name in rows}

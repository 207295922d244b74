"""Connected components against a brute-force union-find; sketches against
exact counts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rebill.operators import components
from rebill.plans import jobs


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if x is not None and e[0] != e[1] and None not in e}
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


def spark_components(spark, edges):
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r.node: (r.component, r.size) for r in components.connected_components(df).collect()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components_equal_union_find(spark, edges):
    assert spark_components(spark, edges) == union_find(edges)


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = chain + star + [(5, 5), (7, 6)]
    assert spark_components(spark, edges) == union_find(edges)


def test_link_components_of_the_data(spark, data_dir):
    folder = f"{data_dir}/odd"
    t = jobs.tables(spark, folder)
    owners = {r.id: r.factura_id for r in t.factura_validaciones.collect()}
    edges = [
        (owners[r.factura_validacion_id], r.factura_id)
        for r in t.factura_validacion_duplicados.collect()
        if r.factura_validacion_id in owners
    ]
    got = {r.factura_id: (r.component, r.size) for r in jobs.duplicate_link_components(spark, folder).collect()}
    assert got == union_find(edges)

"""Line networks from label propagation equal union-find over the same links."""

from transitlake.operators import cleaning, combined
from transitlake.sources import inputs


def _union_find(lines, links):
    parent = {x: x for x in lines}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in lines:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark, small_root):
    pos = cleaning.clean_positions(inputs.position_records(spark, small_root))
    trips = cleaning.dedupe_trips(cleaning.clean_trips(inputs.trip_log_raw(spark, small_root)))
    got = {r.linha: (r.componente, r.tamanho) for r in combined.line_vehicle_components(pos, trips).collect()}

    lines = {r.linha for r in pos.select("linha").union(trips.select("linha")).collect() if r.linha is not None}
    by_vd = {}
    for r in combined.line_vehicle_links(pos, trips).collect():
        by_vd.setdefault((r.vd.v, r.vd.dia), set()).add(r.linha)
    links = [(a, b) for group in by_vd.values() for a in group for b in group if a < b]
    assert got == _union_find(lines, links)


def test_components_on_a_chain(spark):
    # Lines A-B-C-D chained through shared made-up vehicle-days, E alone.
    import datetime as dt

    d = dt.date(2024, 12, 1)
    edges = spark.createDataFrame(
        [("A", (1, d)), ("B", (1, d)), ("B", (2, d)), ("C", (2, d)), ("C", (3, d)), ("D", (3, d))],
        "linha string, vd struct<v: bigint, dia: date>",
    )
    lines = spark.createDataFrame([(x,) for x in "ABCDE"], "linha string")
    got = {r.linha: (r.componente, r.tamanho) for r in combined.line_components(lines, edges).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 1)}


def test_long_chain_is_one_component(spark):
    # 250 made-up lines, each sharing one vehicle-day with the next.
    import datetime as dt

    day, names = dt.date(2024, 12, 1), [f"L{(i * 97) % 250:03d}" for i in range(250)]
    edges = [(names[i + k], (i, day)) for i in range(249) for k in (0, 1)]
    got = combined.line_components(spark.createDataFrame([(x,) for x in names], "linha string"),
                                   spark.createDataFrame(edges, "linha string, vd struct<v: bigint, dia: date>"))
    assert {(r.componente, r.tamanho) for r in got.collect()} == {("L000", 250)}

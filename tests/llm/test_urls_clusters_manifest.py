"""URL filters, clustering and the manifest against plain recomputation, on small invented tables."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from churnlens.llm import clustering, manifest, url_filters

URLS = [
    "https://www.Example.com/en/9?x=/fr/", "http://example.com/en", "http://example.com/en/", "http://a.b.example.com/en/x/y",
    "http://notexample.com/en/", "https://x.net/es/1#a", "https://x.net/ES/1", "ftp://x.net?/es/", "net/es/", "://net/fr/",
    "http://com", "http://com/", "http://a..com//en/", "http://user@example.com:80/en/", "", None, "http://", "x\ny://q.com/a\nb",
    "http://k." + "l." * 20 + "deep.org/" + "d/" * 30 + "end", "http://example.com/english", "http://example.com/en/" + "z" * 50_000,
]
RULES = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/es/", "block"), ("example.com", "/eng", "allow"), ("deep.org", "/" + "d/" * 20, "block"), ("org", None, "allow"),
         ("l." * 15 + "deep.org", "/", "allow"), (None, "/", "block"), ("", "/", "block")]


def judged(url: str | None, rules: list[tuple]) -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [(len(h + (p or "")), len(h), v, h.lower() + (p or "")) for h, p, v in rules
            if h and ("." + host).endswith("." + h.lower()) and path.startswith(p or "") and host]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


@pytest.mark.parametrize("rules", [RULES, [r for r in url_filters.PAGE_RULES], []])
def test_urls_equal_a_check_of_every_rule(spark, rules):
    rows = [(i, url, "h", "v") for i, url in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got == {i: judged(url, rules) for i, url, _, _ in rows}
    assert url_filters.judge_urls(pages.limit(0), url_filters.rule_table(spark)).count() == 0


def plain_clusters(rows: list[tuple], count: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    place = [hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest() for i, _ in kept]
    centroids = [kept[k][1] for k in sorted(range(len(kept)), key=lambda k: (place[k], kept[k][1]))[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted(((i or -1), nearest(v)[1], nearest(v)[0]) for i, v in kept)


@pytest.mark.parametrize("count, rows", [(7, 300), (40, 12), (3, 0)])
def test_clusters_equal_plain_kmeans(spark, count, rows):
    pick = random.Random(rows)
    table = [(i, [round(pick.gauss(i % 5, 0.4), 1) for _ in range(6)]) for i in range(rows)]
    if rows > 100:  # repeated rows, ties, and vectors that can't be used
        table += table[:40] + [(None, table[0][1]), (900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]),
                               (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [0.0] * 6), (905, [0.0] * 6)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in table], "vec_id long, embedding array<double>, cluster string")
    found, _ = clustering.cluster_vectors(frame.repartition(3), clusters=count, rounds=4, size=6)
    got = sorted(((r["vec_id"] or -1), r["cluster"], r["distance"]) for r in found.collect())
    assert got == plain_clusters(table, count, 4, 6)


def test_bounds_never_exceed_distances_and_spare_some():
    noise = np.random.default_rng(3)
    centres = noise.integers(-90_000, 90_000, (12, 64))
    vectors = np.repeat(centres, 50, axis=0) + noise.integers(-900, 900, (600, 64))
    pivots = clustering.choose_pivots(centres)
    nearest = clustering.Nearest(centres, pivots)
    near = clustering._roots(vectors, pivots.reshape(-1, 64))
    assert (nearest.bounds(near) <= clustering._roots(vectors, centres)).all()
    cluster, _, measured = nearest.assign(vectors, near)
    assert (cluster == np.repeat(np.arange(12), 50)).all() and measured < 0.5 * 12 * 600


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            run = nodes[at - at % 3:at - at % 3 + 3]
            for leaf in under[at]:
                steps[leaf].append(("".join(run[:at % 3]), "".join(run[at % 3 + 1:])))
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        under = [sum(under[i:i + 3], []) for i in range(0, len(under), 3)]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 2, "": 1, "a": 31, "é": 9, "z": 10, "=": 27, "b": 4}
    rows = [(None if k == 3 else k // 2, source, f"text {k} é") for source, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "id long, source string, text string").repartition(4)
    leaves = frame.select("*", manifest.leaf_digest([frame["id"], frame["source"], frame["text"]]).alias("leaf"))
    built = manifest.build_manifest(leaves, "id", "source", levels)
    got = built.select("*", manifest.fold(built["leaf"], built["witness"]).alias("folded")).collect()

    def leaf(row: tuple) -> str:
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == source)
        trees[source] = [o[2] for o in own], *plain_tree([o[2] for o in own])
    root, tops = plain_tree([t[1] for t in trees.values()])
    want = {(lf, top, root, tuple(steps + above)) for (own, top, all_steps), above in zip(trees.values(), tops)
            for lf, steps in zip(own, all_steps)}
    assert {(r["leaf"], r["subroot"], r["root"], tuple((s["left"], s["right"]) for s in r["witness"])) for r in got} == want
    assert len(got) == len(rows) and all(r["folded"] == root for r in got)
    assert manifest.build_manifest(leaves.limit(0), "id", "source").count() == 0

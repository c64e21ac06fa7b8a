import hashlib
import random
import re
from itertools import combinations

import numpy as np

from tests.llm.samples import SCHEMA, documents, words
from tidelake.llm import fuse_filter
from tidelake.llm.components import components
from tidelake.llm.exact_dedup import exact_duplicates, without_exact_copies
from tidelake.llm.near_dedup import near_duplicates, without_near_copies
from tidelake.llm.vector_dedup import RECALL, audit, link_vectors


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def test_filter_knows_its_members_and_few_others():
    pick = np.random.default_rng(0)
    for n in (0, 1, 3, 50, 20_000):
        keys, others = pick.integers(0, 2**63, (2, n), dtype=np.uint64)
        data = fuse_filter.build(keys)
        assert fuse_filter.contains(data, keys).all()
        assert fuse_filter.contains(data, others).mean() < 0.01 if n > 1000 else True


def test_exact_groups_match_brute_force(spark):
    docs = documents(spark)
    rows = docs.collect()
    groups = {}
    for r in rows:
        text = r["text"] or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), r["doc_id"]))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    assert sorted(tuple(r) for r in exact_duplicates(docs).collect()) == want
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({min(g)[1] for g in groups.values()})


def test_near_groups_match_brute_force(spark):
    docs = documents(spark)
    # many near copies of one text, edited at random so that some link only through others
    edited = [(100 + i, " ".join(w if (i * 31 + j * 17) % 97 > i % 9 else "edit" for j, w in enumerate(words(9, 100))), None, "a", "x", 0)
              for i in range(60)]
    docs = docs.unionByName(spark.createDataFrame(edited, SCHEMA))
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sorted(sets), links)
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == \
        {(i, len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert {r["doc_id"] for r in without_near_copies(docs).collect()} == {i for i in want if want[i] == i}


def test_near_copies_whose_signature_bits_differ_by_chance(spark):
    text = [f"w2009x{i}" for i in range(44)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:34]))], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {1}


def test_near_groups_of_nothing_and_of_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d e f", None, None, None, None)] * 2, SCHEMA)).collect()
    assert [(r["component_id"], r["kept"]) for r in rows] == [(None, True)] * 2


def test_vector_links_match_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 16))
    rows = [(i, int(i % 2), (centres[i % 12] + pick.normal(size=16) * 0.12).tolist()) for i in range(240)]
    rows += [(300, 0, rows[0][2]), (301, None, rows[0][2]), (302, 0, None), (303, 0, [0.0] * 16), (304, 0, [float("nan")] * 16),
             (305, 0, [None] * 16), (306, 0, [1.0, 2.0]), (307, 1, [])]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    usable = [(i, label, np.array(v, dtype=np.float32).astype(float)) for i, label, v in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[1] == b[1] and len(a[2]) == len(b[2])
             and a[2] @ b[2] / np.linalg.norm(a[2]) / np.linalg.norm(b[2]) >= 0.93]
    want = smallest_reachable([r[0] for r in rows], links)
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got} == \
        {(i, sum(i in x for x in links), want[i], want[i] == i) for i in want}


def test_dense_groups_of_vectors_join_by_their_weaker_links(spark):
    pick = np.random.default_rng(8)
    one, other = np.eye(32)[0], np.array([0.95, (1 - 0.95 ** 2) ** 0.5, *[0.0] * 30])
    rows = [(i, 0, (np.eye(32)[5] + pick.normal(size=32) * 0.01).tolist()) for i in range(180)]
    rows += [(200 + i, 1, ((one, other)[i % 2] + pick.normal(size=32) * 0.001).tolist()) for i in range(16)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).where("vec_id >= 200").collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(200, 15)}


def test_audit_sees_missed_pairs_beside_a_large_group(spark):
    axes = np.eye(64)
    units = [(i, axes[0]) for i in range(150)] + [(200 + i, axes[1 + i // 2]) for i in range(20)]
    nodes = spark.createDataFrame([(i, 0, x.tobytes(), 1, 64) for i, x in units],
                                  "node long, label int, unit binary, copies long, dims int")
    large = [(i, 149, 0) for i in range(150)]
    pairs = [(200 + i, 1, 200 + i // 2 * 2) for i in range(20)]
    counted = "node long, n_links long, component long"
    assert audit(nodes, spark.createDataFrame(large, counted)) < RECALL
    assert audit(nodes, spark.createDataFrame(large + pairs, counted)) == 1


def test_components_match_a_search_of_the_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    edges += [(200 + i, 201 + i) for i in range(40)] + [(300, 300 + i) for i in range(30)] + [edges[0], (7, 7)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == smallest_reachable(nodes, [(a, b) for a, b in edges if a != b])
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []

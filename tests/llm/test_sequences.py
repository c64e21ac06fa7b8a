import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import SCHEMA, documents, words
from tidelake.llm.mixing import mix_sources, mixed
from tidelake.llm.packing import TOKENIZER_FILE, best_fit_decreasing, pack_documents


def test_best_fit_needs_no_more_than_textbook_packing():
    pick = np.random.default_rng(3)
    for _ in range(20):
        lengths = pick.integers(1, 101, 300)
        room = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [r for r in room if r >= length]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 100) - length)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        runs = best_fit_decreasing(counts, 100)
        assert 1 + max(sequence for _, _, sequence, _ in runs) <= len(room)


def test_packed_ids_match_the_tokenizer(spark):
    docs = documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    want = []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want += [(r["doc_id"], i, 2048 * i, len(p), zlib.crc32(p.tobytes())) for i in range(-(-len(ids) // 2048))
                 for p in [ids[2048 * i:2048 * (i + 1)]]]
    got = pack_documents(docs).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(own)]).tolist()]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_meets_its_targets(spark):
    sizes = {"a": 400, "b": 30, "c": 200, None: 900}
    rows = [(i, " ".join(words(i, 20 + i % 50)), None, s, "x", 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(got) == sorted(mix_sources(docs).collect())
    source, taken, targets, own = {r[0]: r[3] for r in rows}, defaultdict(int), {}, {}
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]], own[source[r["doc_id"]]] = r["target"], r["source_size"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(own.values()))
    assert all(abs(taken[s] - targets[s]) <= 70 and targets[s] <= 2 * own[s] + 1e-6 for s in sizes)
    level = max(targets[s] / w for s, w in zip(("a", "b", "c", None), (5, 2, 1, 5)))
    assert all(targets[s] == pytest.approx(min(2 * own[s], level * w)) for s, w in zip(("a", "b", "c", None), (5, 2, 1, 5)))


def test_mix_of_odd_rows(spark):
    docs = documents(spark)
    got = mix_sources(docs).collect()
    counted = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()}
    assert len(got) == docs.count() and all(r["size"] == counted[r["doc_id"]] for r in got)
    assert mixed(docs).columns == docs.columns
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0

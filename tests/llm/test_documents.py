"""Token records, mixing, near duplicates and decontamination against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from stratum.llm import decontaminate, jobs, mixing, neardup, records
from stratum.llm.graph import connected_components
from stratum.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count string, node long"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", s, 1, "a", 5) for i, t, s in rows], SCHEMA)


def odd_rows():
    """Made-up rows: nulls, empty and repeated texts, a repeated row and a very long text."""
    words = [f"w{i}" for i in range(3000)]
    rng = random.Random(3)
    base = [rng.choice(words) for _ in range(200)]
    near = base.copy()
    near[100] = "changed"
    long = " ".join(rng.choice(words) for _ in range(60_000))
    return [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one two", "b"), (5, "One  two", "b"), (6, " ".join(base), "b"),
            (7, " ".join(near), None), (8, long, "a"), (9, long + " end", "c"), (None, "one two", "c"), (None, None, None),
            (4, "one two", "b"), (10, "é ß <|endoftext|> 'sx  y", "a"), (11, "ends in a break\n", "a"), (12, "a \n b\n\nc's 12", "a")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def component_ids(rows, percent):
    """Smallest reachable id by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        n = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = {}
    for i, shingles in sets.items():
        for s in shingles:
            holders.setdefault(s, []).append(i)
    common = {}
    for ids in holders.values():
        for pair in itertools.combinations(ids, 2):
            common[pair] = common.get(pair, 0) + 1
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            label[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, sf001, percent):
    docs = jobs.read(spark, sf001, "documents")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, percent).collect()}
    assert found == component_ids([(r.doc_id, r.text) for r in docs.collect()], percent)


def test_near_duplicates_of_a_chain_in_tiles(spark, monkeypatch):
    """A family in which only neighbours are similar stays one component, also when cut into many tiles."""
    monkeypatch.setattr(neardup, "SIGNATURE_PART", 4)
    monkeypatch.setattr(neardup, "SHINGLE_PART", 900)
    monkeypatch.setattr(neardup, "SHINGLE_SHARE", 2000)
    rng = random.Random(5)
    words = [str(rng.random()) for _ in range(600)]
    rows = [(i, " ".join(words[8 * i:8 * i + 204]), "a") for i in range(40)]
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(documents(spark, rows), 85).collect()}
    assert found == {i: 0 for i in range(40)}


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    found = neardup.near_duplicates(docs, 85).collect()
    assert len(found) == len(odd_rows())
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert [by_id[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)] == [1, 2, 3, 4, 4, 6, 6, 8, 8]
    assert [by_id[i].n_shingles for i in (1, 2, 3, 4, 6)] == [0, 0, 0, 1, 196]
    assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)
    kept = neardup.distinct_documents(docs, 85)
    assert kept.columns == docs.columns
    left = [r.doc_id for r in kept.collect()]
    assert len(left) == 10 and set(left) == {None, 1, 2, 3, 4, 6, 8, 10, 11, 12}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_one_of_equal_rows_stays(spark):
    """Repeated rows and copies without an id go; other texts under the same id stay."""
    text = "one and the same text of a few words"
    docs = documents(spark, [(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "a"), (None, text, None), (1, "another text altogether", "a")])
    assert sorted(r.text for r in neardup.distinct_documents(docs).collect()) == ["another text altogether", text]


def test_connected_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 50)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame(path + star + [(1, 0), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(30)}}


def test_token_records_round_trip(spark, sf001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    for docs in (jobs.read(spark, sf001, "documents"), documents(spark, odd_rows())):
        rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
        expected, start = [], 0
        for r in rows:
            ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
            expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        found = records.token_records(spark, docs, jobs.tokenizer_file()).collect()
        assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_token_records_of_no_rows_and_damage(spark, tmp_path):
    assert records.token_records(spark, documents(spark, []), jobs.tokenizer_file()).count() == 0
    folder = run_folder(spark, "damaged")
    index = records.write_records(documents(spark, [(1, "some text", "a")]), folder, jobs.tokenizer_file()).first()
    path = os.path.join(folder.removeprefix("file:"), "files", index.file)
    data = bytearray(open(path, "rb").read())
    assert len(data) == index.length and index.offset == 0
    data[-6] ^= 1
    (tmp_path / "copy").write_bytes(data)
    with open(tmp_path / "copy", "rb") as f, pytest.raises(ValueError, match="damaged record payload"):
        list(records.read_frames(f))


def poured(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing again what capped sources leave, until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in above}
        open_ -= above
        left -= sum(most * sizes[s] for s in above)
    return target


def test_mix_meets_targets(spark, sf01):
    docs = jobs.read(spark, sf01, "documents")
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(rows) == sorted(again)
    assert {r.doc_id: r["size"] for r in rows} == {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in docs.collect()}
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert targets == pytest.approx(poured(sizes))
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in targets)


def test_mix_of_groups_larger_than_a_flight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FLIGHT_ROWS", 20)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 300), "big" if i % 3 else "small") for i in range(600)]
    found = mixing.mix_sources(documents(spark, rows), weights=(1, 5)).collect()
    for source in ("big", "small"):
        of = [r for r in found if r.source == source]
        assert sum(r["size"] * r.copies for r in of) == pytest.approx(of[0].target, rel=0.01)
        share = of[0].target / of[0].source_size
        assert sum(r.copies for r in of) == pytest.approx(share * len(of), abs=3)


def test_mix_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(odd_rows())
    sizes = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    assert {r.source: r.target for r in found} == pytest.approx(poured(sizes))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_contamination(docs, items, window=10):
    """Hit words and items by scanning every document for every window."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, named = split(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    named |= found
        names = sorted(str(x) for x in named if x is not None)
        yield doc_id, len(words), len(hit), len(names), bool(hit), hashlib.sha256(",".join(names).encode()).hexdigest()


def test_contamination_matches_scan(spark, sf01):
    docs, items = jobs.read(spark, sf01, "documents"), jobs.read(spark, sf01, "benchmark")
    expected = sorted(plain_contamination([(r.doc_id, r.text) for r in docs.collect()], items.collect()))
    found = sorted(map(tuple, jobs.document_contamination(spark, sf01).collect()))
    assert found == expected
    assert sum(r[4] for r in found) > 10


def test_contamination_in_blocks_and_shards(spark, monkeypatch):
    """Several passes over the benchmark and many shards give the result of one."""
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = [(1, passage), (2, "Short item"), (3, None), (4, "..."), (None, "nameless item of words"), (5, passage.upper() + " nu xi"), (1, "again short item")]
    rows = [(1, f"x {passage} y {passage}"), (2, "a short item, short item"), (3, None), (4, ""), (None, "Short-item"),
            (5, "item"), (6, "nameless item of words"), (7, passage[:40]), (8, passage), (8, "alpha")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [(*r, "a") for r in rows])
    expected = sorted(plain_contamination(rows, items), key=str)
    for block, piece, words in ((2_000_000, 20_000, 500_000), (5, 2, 1)):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        monkeypatch.setattr(decontaminate, "PIECE_WORDS", piece)
        monkeypatch.setattr(decontaminate, "SHARD_WORDS", words)
        found = decontaminate.contamination(docs, benchmark).collect()
        got = [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated, hashlib.sha256(",".join(r["items"]).encode()).hexdigest()) for r in found]
        assert sorted(got, key=str) == expected
    longest = {m.item_id: m.length for m in decontaminate.with_matches(docs, benchmark).filter("row.doc_id = 8 and n_words > 1").first().matches}
    assert longest == {1: 12, 5: 12}
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect() if r.doc_id) == [3, 4, 5, 7, 8]
    assert decontaminate.contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert decontaminate.contamination(docs.limit(0), benchmark).count() == 0


def test_contamination_by_repeated_words(spark):
    """A very long text of one word meets items of that word without listing pairs of places."""
    items = [(i, "same " * n) for i, n in enumerate([400, 400, 5_000, 3, 12])]
    docs = documents(spark, [(1, "same " * 1_000_000, "a"), (2, "x same same y same same same", "a"), (3, "same", None)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, benchmark).collect()}
    assert found == {1: (1_000_000, 1_000_000, ["0", "1", "2", "3", "4"]), 2: (7, 3, ["3"]), 3: (1, 0, [])}


def test_places_of_matches(spark):
    """Spans join what all items cover; each item has its own longest match."""
    words = [f"w{i}" for i in range(60)]
    benchmark = spark.createDataFrame([(1, " ".join(words[:30])), (2, " ".join(words[20:50])), (3, " ".join(words[:30]))], "item_id long, text string")
    text = " ".join(["a", *words[5:17], "b", *words[:45]])
    row = decontaminate.with_matches(documents(spark, [(1, text, "a")]), benchmark).first()
    assert [tuple(s) for s in row.spans] == [(1, 12), (14, 45)]
    assert sorted(map(tuple, row.matches)) == [(1, 14, 30), (2, 34, 25), (3, 14, 30)]

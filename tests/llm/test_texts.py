"""Repeated passages by brute force; language and toxicity by held-out accuracy."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from stratum.llm import jobs, language, lines, toxicity

SCHEMA = "doc_id long, text string, score string, lines string, label int"


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "l", None) for i, t in rows], SCHEMA)


def worded_lines(text):
    return [x.strip(" ") for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]


def repeated_passages(texts, words):
    """Runs of lines of at least ``words`` words that occur more than once, counted over all texts."""
    seen = {}
    for text in texts:
        found = worded_lines(text)
        for i in range(len(found)):
            n = 0
            for j in range(i, len(found)):
                n += len(found[j].split())
                if n >= words:
                    run = tuple(found[i:j + 1])
                    seen[run] = seen.get(run, 0) + 1
                    break
    return {run: n for run, n in seen.items() if n > 1}


def passage(rng, n_lines, n_words):
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) + " " + " ".join(rng.choice("abcdefgh") * 3 for _ in range(n_words - 1)) for _ in range(n_lines)]


def test_no_guaranteed_passage_stays_twice(spark, sf01):
    docs = jobs.read(spark, sf01, "documents").select("doc_id", "text")
    before = {r.doc_id: r.text for r in docs.collect()}
    rows = jobs.document_lines(spark, sf01).collect()
    assert len(rows) == len(before)
    assert repeated_passages(before.values(), lines.GUARANTEE) and not repeated_passages([r.text for r in rows], lines.GUARANTEE)
    # Only lines that lie in a repeated run of the shortest length may go, and each stays somewhere.
    short = {line for run in repeated_passages(before.values(), lines.NOISE) for line in run}
    left = {line for r in rows for line in worded_lines(r.text)}
    for r in rows:
        if r.n_removed:
            gone = set(worded_lines(before[r.doc_id])) - set(worded_lines(r.text))
            assert gone <= left
            assert len(r.text.split("\n")) == r.n_lines - r.n_removed or not r.text
        else:
            assert r.text == before[r.doc_id]
    assert short


def test_passages_of_any_layout(spark):
    rng = random.Random(4)
    own = lambda: passage(rng, 3, 12)
    one, three, many, short = passage(rng, 1, 55), passage(rng, 3, 18), passage(rng, 30, 2), passage(rng, 1, 20)
    rows = [(1, [*own(), *one, *own()]), (2, [*own(), *three]), (3, many), (4, [*short, *own()]),
            (5, [*one, *own()]), (6, [*own(), *three[:2], "", " ", three[2] + "  ", *own()]), (7, [*own(), *many, *own(), *many]), (8, [*own(), *short])]
    texts = {i: "\n".join(x) for i, x in rows}
    found = {r.doc_id: r for r in lines.without_repeated_lines(documents(spark, texts.items())).collect()}
    assert {i: r.n_removed for i, r in found.items()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 3, 7: 60, 8: 0}
    assert found[5].text == "\n".join(rows[4][1][1:])
    assert found[6].text == "\n".join([*rows[5][1][:3], "", " ", *rows[5][1][8:]])


def test_passage_after_partial_copies(spark):
    """A passage goes whole although the first documents hold only its beginning or its end."""
    rng = random.Random(14)
    rows, n = [], 0
    for sizes in [[5] * 15, [10, 3, 20, 7, 15, 5, 12], [30, 2, 2, 30, 1, 1, 1], [49, 1, 1, 1, 1, 20], [1, 1, 40, 1, 30, 2]] * 4:
        whole = [passage(rng, 1, k)[0] if k > 1 else "".join(rng.choice("abcdefgh") for _ in range(12)) for k in sizes]
        cut = rng.randint(1, len(whole) - 1)
        own = lambda: passage(rng, 3, 12)
        for part in (whole[:cut], whole[cut:], whole[:-1], whole, whole):
            rows.append((n, "\n".join([*own(), *part, *own()]), part))
            n += 1
    found = {r.doc_id: r for r in lines.without_repeated_lines(documents(spark, [(i, t) for i, t, _ in rows])).collect()}
    assert all(found[i].n_removed == len(part) for i, _, part in rows if i % 5 == 4)
    assert all(len(found[i].text.split("\n")) >= 6 for i in found)


def test_passages_of_very_uneven_lines(spark):
    """The last lines of a long passage go too, however far they lie from its last long line."""
    rng = random.Random(15)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    rows = {}
    for i in range(2000):
        sizes = []
        while sum(sizes) < 100:
            sizes.append(rng.choice([1, 1, 1, 2, 30, 40, 49]))
        rows[i] = rows[i + 2000] = "\n".join(" ".join(word() for _ in range(n)) for n in sizes)
        rows[i + 2000] += "\n" + " ".join(word() for _ in range(60))
    found = lines.without_repeated_lines(documents(spark, rows.items())).collect()
    assert all(r.n_removed == (r.n_lines - 1 if r.doc_id >= 2000 else 0) for r in found)


def test_lines_of_odd_rows(spark):
    rng = random.Random(6)
    long = "\n".join(passage(rng, 3000, 9))
    same = "\n".join(["same words over and over again"] * 40)
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, long), (5, long), (5, long), (None, long), (6, same), (7, "\n" + long[:500]), (7, "other")]
    found = lines.without_repeated_lines(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {(r.doc_id, r.n_removed): r.text for r in found}
    assert texts[1, 0] is None and texts[2, 0] == "" and texts[3, 0] == "\n\n" and texts[4, 0] == long
    assert texts[5, 3000] == texts[None, 3000] == "" and texts[7, 0] == "other"
    assert 0 < len(next(t for (i, _), t in texts.items() if i == 6)) < len(same)
    assert lines.without_repeated_lines(documents(spark, [])).count() == 0


def test_language_of_held_out_documents(spark, sf01):
    truth = jobs.read(spark, sf01, "documents").select("doc_id", "lang")
    found = jobs.document_language(spark, sf01).join(truth, "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() >= 0.99 * found.count() > 0
    assert found.filter("score < 0 or score > 1").count() == 0


def test_language_backs_off_and_takes_odd_rows(spark):
    """Made-up languages: unseen words are told apart by their endings."""
    rng = random.Random(8)
    word = lambda end: "".join(rng.choice("bcdfg") for _ in range(4)) + end
    rows = [(i, " ".join(word("ung" if i % 2 else "ión") for _ in range(30)), "aa" if i % 2 else "bb") for i in range(60)]
    labelled = spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    docs = documents(spark, [(1, "zzzung ZZUNG"), (2, "zzzión"), (3, None), (4, ""), (5, "123 !?"), (7, "² ½ Ⅷ"), (None, "zión"), (6, "zung " * 50_000), (6, "ж")])
    found = [(r.doc_id, r.lang_pred) for r in language.identify_language(docs, model).collect()]
    assert sorted(found, key=str) == sorted([(1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "und"), (7, "und"), (None, "bb"), (6, "aa"), (6, "aa")], key=str)
    nothing = language.fit_language_model(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), model).count() == 0


def test_rare_languages_are_learned(spark):
    """Made-up languages: one has a single document, one few and only rare words, one no letters at all."""
    rng = random.Random(12)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    rows = [(i, " ".join(word("abcde") for _ in range(40)), "aa") for i in range(400)]
    rows += [(1000, " ".join(word("vwxyz") for _ in range(40)), "bb"), *((None, " ".join(word("klmno") for _ in range(40)), "cc") for _ in range(3)), (1001, "12 34", "dd")]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_documents=20)
    assert model.languages == ["aa", "bb", "cc"]
    assert model.frequencies.shape == (len(model.known) + len(model.grams), 3)
    assert {"vwxyz"[i] for i in range(5)} < set(model.grams) and sum(word in text.split() for _, text, _ in rows for word in model.known) > 700
    docs = documents(spark, [(1, "abcde ebcda"), (2, "vwxyz zxywv"), (3, "klmno onmlk")])
    assert {r.doc_id: r.lang_pred for r in language.identify_language(docs, model).collect()} == {1: "aa", 2: "bb", 3: "cc"}


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = jobs.read(spark, sf01, "labels")
    found = jobs.document_toxicity(spark, sf01).join(labels, "doc_id").filter("held_out")
    count = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert count[1, 1] >= 0.85 * (count[1, 1] + count.get((1, 0), 0))
    assert count.get((0, 1), 0) <= 0.01 * count[0, 0]


def test_toxicity_of_odd_rows(spark):
    """Made-up texts in which one invented word marks the toxic ones."""
    rng = random.Random(9)
    text = lambda toxic: " ".join(rng.choice(["grumblot"] if toxic and rng.random() < 0.2 else ["plain", "words", "here", "and", "there"]) for _ in range(40))
    labelled = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(900, None, 0), (901, "x", None)], "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(labelled)
    docs = documents(spark, [(1, "you are a grumblot and a GRUMBLOT grumblot"), (2, "plain words"), (3, None), (4, ""), (None, "words"), (5, "words " * 50_000), (5, "here")])
    found = toxicity.score_toxicity(docs, model).collect()
    assert {r.doc_id for r in found if r.predicted} == {1} and len(found) == 7
    assert all(0 <= r.score <= 1 for r in found)
    kept = toxicity.civil_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == 6
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    for label in (0, 1):
        only = toxicity.fit_toxicity(labelled.filter(F.col("label") == label))
        assert {r.predicted for r in toxicity.score_toxicity(docs, only).collect()} == {label}
    assert toxicity.fit_toxicity(labelled.limit(0)).constant == 0


def test_toxicity_of_a_rare_label(spark):
    """Made-up texts: one in a hundred is toxic, and the sample would hold hardly any."""
    rng = random.Random(16)
    text = lambda toxic: " ".join(rng.choice(["grumblot"] if toxic and rng.random() < 0.2 else ["plain", "words", "here", "and", "there"]) for _ in range(40))
    labelled = spark.createDataFrame([(i, text(i % 100 == 0), int(i % 100 == 0)) for i in range(4000)], "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(labelled, most_documents=60)
    docs = documents(spark, [(1, text(True) + " grumblot"), (2, text(False))])
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()} == {1: 1, 2: 0}

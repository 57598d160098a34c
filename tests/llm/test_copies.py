"""Near copies, fingerprints, passages and recurring lines against plain definitions of the same."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from classfund.llm.components import components
from classfund.llm.fingerprints import likeness, with_fingerprint
from classfund.llm.jaccard_join import least_matches, near_duplicates, pairs_in_cells, without_near_duplicates
from classfund.llm.line_templates import without_recurring_lines
from classfund.llm.repeated_passages import document_passages, repeated_passages
from classfund.llm.shingles import shingles, words

from ..conftest import data_root
from .texts import ODD_TEXTS, documents, prose


def shingle_set(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a: str, b: str) -> float:
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / len(a | b)


def edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


def test_links_are_those_of_brute_force(spark):
    base = prose(5, 120)
    texts = [*ODD_TEXTS, base, base.upper(), *[edited(base, i) for i in range(0, 110, 4)], edited(base, 20, 40, 60, 80),
             *[prose(100 + i, 30) + " " + prose(7, 60) for i in range(20)]]
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a is not None and b is not None and (a == b or a.split() and b.split() and similarity(a, b) >= 0.8):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = documents(spark, texts).withColumn("size", F.lit("clash")).withColumn("component", F.lit(0))
    assert sorted(near_duplicates(rows).collect()) == [(i, root[i], links[i]) for i in range(len(texts))]


def test_large_groups_meet_in_blocks(spark):
    base = prose(8, 200)
    found = near_duplicates(documents(spark, [edited(base, i % 200, i // 200) for i in range(600)])).collect()
    assert {r.class_id for r in found} == {0} and min(r.links for r in found) >= 590


def test_no_documents_no_links(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates(documents(spark, [None, None])).collect() == [(0, 0, 0), (1, 1, 0)]


def test_one_document_of_each_class_stays(spark):
    base, other = prose(30, 100), prose(31, 100)
    rows = [(4, base), (4, base), (3, edited(base, 50)), (7, base), (None, base),  # one class; 3 has the least id
            (7, other), (7, other),  # repeated rows, with an id that a dropped text has as well
            (None, prose(32, 50)), (None, prose(32, 50)), (9, None), (9, None), (10, ""), (11, "")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, row string")
    found = sorted((tuple(r) for r in without_near_duplicates(docs).collect()), key=str)
    kept = [(3, edited(base, 50)), (7, other), (None, prose(32, 50)), (9, None), (9, None), (10, "")]
    assert found == sorted(((*row, "clash") for row in kept), key=str)
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_what_could_still_be_similar():
    assert least_matches(0.8, 1e-6) == sorted(least_matches(0.8, 1e-6)) and least_matches(0.8, 1e-6)[-1] < 0.8 * 128


def test_pairs_of_cells():
    found = {(int(a), int(b)) for left, right in pairs_in_cells(np.array([1, 1, 1, 2, 3, 3, 3]), np.array([0, 0, 0, 0, 0, 1, 1]),
                                                                np.array([True] * 4 + [False] * 3)) for a, b in zip(left, right)}
    assert found == {(0, 1), (0, 2), (1, 2), (4, 5), (4, 6)}


def test_shingles_ignore_kind_of_white_space():
    hashes, starts = shingles(pa.array(["a b\nc  d e f", "a b c d e f", None, "", "a b", "b a"]))
    assert starts.tolist() == [0, 2, 4, 4, 4, 5, 6] and hashes[:2].tolist() == hashes[2:4].tolist() and hashes[4] != hashes[5]


def test_long_texts_are_hashed_in_windows_alike(monkeypatch):
    texts = pa.array([*ODD_TEXTS, prose(70, 900), "x" * 700, f"{'y' * 500} {prose(71, 300)}\n", "", None, prose(72, 2)])
    whole = words(texts)
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr("classfund.llm.shingles.WINDOW_BYTES", size)
        monkeypatch.setattr("classfund.llm.shingles.CHUNK_BYTES", 16)
        assert all(np.array_equal(a, b) for a, b in zip(whole, words(texts), strict=True))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (200, 200)]
    assert sorted(components(spark.createDataFrame(chain, "a long, b long")).collect()) == [
        *[(i, 0) for i in range(61)], (100, 100), (101, 100)]


def test_fingerprints_estimate_similarity(spark):
    base = prose(9, 400)
    others = [base, edited(base, *range(0, 100, 20)), edited(base, *range(0, 400, 20)), prose(10, 400)]
    rows = with_fingerprint(with_fingerprint(spark.createDataFrame([(base, o) for o in others], "text string, other string")),
                            "other", "second").select(likeness(F.col("fingerprint"), F.col("second"))).collect()
    assert [r[0] for r in rows] == [pytest.approx(similarity(base, o), abs=0.12) for o in others] and rows[0][0] == 1
    odd = with_fingerprint(documents(spark, ODD_TEXTS)).select("text", "fingerprint").collect()
    assert all(len(r.fingerprint) == 512 for r in odd) and len({r.fingerprint for r in odd if not (r.text or "").strip()}) == 1


def test_later_copies_of_a_passage_are_found(spark):
    passage = prose(11, 60)
    texts = [prose(20, 80), f"{prose(21, 30)} {passage} {prose(22, 30)}", f"É {prose(23, 45)} {passage}\n{prose(24, 9)}", None, ""]
    found = repeated_passages(documents(spark, texts).withColumn("digest", F.lit(1))).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
    piece = texts[2][found[0].start:found[0].end]
    assert piece in passage and len(piece.split()) == found[0].words >= 40
    assert repeated_passages(documents(spark, [])).count() == 0


def test_repeated_runs_of_words_are_those_of_brute_force(spark):
    """Of every run of 20 and more words that an earlier document has too, and of every word reported."""
    root = data_root("sf0.01")
    reported = defaultdict(list)
    for r in document_passages(spark, root).collect():
        reported[r.doc_id].append((r.start, r.end))
    runs = found = wrong = total = 0
    long, short = set(), set()
    for doc_id, text in sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()):
        places = [m.span() for m in re.finditer(r"[^\x00-\x20]+", text)]
        words = [text[a:b].lower() for a, b in places]
        covered = [any(a <= start and end <= b for a, b in reported[doc_id]) for start, end in places]
        known, own = {}, {}
        for size, seen in ((20, long), (8, short)):
            own[size] = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
            known[size] = {j for i, w in enumerate(own[size]) if w in seen for j in range(i, i + size)}
            seen.update(own[size])
        here = Counter(own[8])  # a passage may also stand earlier in the same document
        again = {j for i, w in enumerate(own[8]) if here[w] > 1 for j in range(i, i + 8)}
        for _, run in groupby(sorted(known[20]), key=lambda j, at=count(): j - next(at)):
            run = list(run)
            runs, found = runs + 1, found + (2 * sum(covered[j] for j in run) >= len(run))
        total += sum(covered)
        wrong += sum(c and j not in known[8] | again for j, c in enumerate(covered))
    assert runs > 100 and found >= 0.95 * runs and wrong <= 0.01 * total


def test_a_repeated_word_is_a_passage_too(spark):
    texts = [f"{prose(60, 30)} {'no ' * 400}{prose(61, 30)}", f"{prose(62, 30)} {'no ' * 300}{prose(63, 30)}", prose(60, 30), prose(60, 30)]
    rows = documents(spark, texts).union(documents(spark, {3: texts[3], 2: prose(64, 50)}))  # a repeated row, and a repeated id
    found = sorted(tuple(r) for r in repeated_passages(rows).collect())
    own = [r for r in found if r[0] < 2]
    assert {r[0] for r in own} == {0, 1} and sum(r[3] for r in own if r[0] == 1) >= 299
    assert [r for r in found if r[0] > 1] == [(2, 0, len(texts[2]), 30, 0), (3, 0, len(texts[3]), 30, 0)]


def test_equal_lines_are_found_whatever_stands_around_them(spark):
    lines = [prose(2000 + i, 22) for i in range(40)]
    texts = [f"{prose(3000 + i, 9)}\n{line}\n{prose(4000 + i, 9)}" for i, line in enumerate([*lines, *lines])]
    found = {r.doc_id: texts[r.doc_id][r.start:r.end] for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == {40 + i: line for i, line in enumerate(lines)}


def test_recurring_templates_go_and_all_documents_stay(spark):
    notice = "Page {} of the invented town gazette"
    texts = [f"{prose(300 + i, 12)}\n{notice.format(i)}\n{prose(600 + i, 9)}" for i in range(30)]
    copies = [f"{prose(50, 10)}\n{prose(51, 10)}"] * 40  # copies of one document are no boilerplate
    rows = documents(spark, [*texts, *copies, None, ""]).withColumn("leaf", F.lit("clash"))
    found = {r.doc_id: r.text for r in without_recurring_lines(rows).collect()}
    assert found == dict(enumerate([*["\n".join(t.split("\n")[::2]) for t in texts], *copies, None, ""]))


def test_copies_count_once_and_protect_no_notice(spark):
    notice = "This notice of the invented town stands everywhere"
    unlike = [f"{prose(5000 + i, 30)}\n{notice}" for i in range(25)]
    menu = "\n".join(prose(5100 + i, 3) for i in range(40))
    pages = [f"{menu}\n{prose(5200 + i, 40)}" for i in range(30)]
    often = [f"{prose(5300, 30)}\n{notice}"] * 600
    lines = [prose(5400 + i, 12) for i in range(12)]
    near = ["\n".join([*lines[:i % 12], f"{lines[i % 12]} edit{i}", *lines[i % 12 + 1:]]) for i in range(60)]
    found = {r.doc_id: r.text for r in without_recurring_lines(documents(spark, [*unlike, *pages, *often, *near])).collect()}
    assert found == dict(enumerate([*(t.split("\n")[0] for t in unlike), *(t.split("\n")[-1] for t in pages),
                                    *(t.split("\n")[0] for t in often), *near]))


def test_short_lines_go_only_if_they_recur_exactly(spark):
    texts = [f"{prose(6000 + i, 12)}\nRead on\n\n}}\nMenu\nRead {prose(6100 + i, 1)}{i}" for i in range(25)]
    found = {r.doc_id: r.text for r in without_recurring_lines(documents(spark, texts)).collect()}
    assert found == {i: "\n".join(t.split("\n")[j] for j in (0, 2, 3, 5)) for i, t in enumerate(texts)}

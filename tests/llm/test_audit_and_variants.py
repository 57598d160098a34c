"""The filter audit, SimHash components and spelling variants, each against a plain replay of its definition."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from classfund.llm.filter_audit import document_filter_audit, filter_audit
from classfund.llm.simhash import document_simhashes, keys_of, simhash_components
from classfund.llm.spelling import document_spellings, frequent_words, runs_of_letters, spelling_forms, with_slips
from ..conftest import data_root
from .texts import ODD_TEXTS, documents, prose

BLANKS = r"[^\x20\x09-\x0D]+"


def replay(documents: list[tuple], good: set, toxic: set) -> set[tuple]:
    """The audit by applying the filters one after the other to every document."""
    least = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    cases = Counter()
    for doc_id, text, part in documents:
        text = text or ""
        words = re.findall(BLANKS, text)
        fails = "".join(name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and least[text] < doc_id}.items() if failed)
        cases[part or "", fails, doc_id in good, doc_id in toxic] += 1
    rows, removals = {}, Counter()
    for part in {case[0] for case in cases}:
        own = {case: n for case, n in cases.items() if case[0] == part}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                out = {case: n for case, n in left.items() if name in case[1]}
                redundant = sum(n for case, n in own.items() if name in case[1] and case not in left)
                left = {case: n for case, n in left.items() if case not in out}
                rows[part, order, step] = [sum(left.values()), sum(out.values()), redundant,
                                           sum(n for case, n in own.items() if case[1] == name),
                                           sum(n for case, n in out.items() if case[2]), sum(n for case, n in out.items() if case[3])]
                removals[part, name] += sum(out.values())
    return {(*key, *row, removals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_a_replay_of_all_orders(spark):
    texts = [*ODD_TEXTS, prose(1, 60), prose(1, 60), prose(2, 60) + " 5%", prose(3, 20).upper(), "a b " * 40, "é " * 80, "$"]
    rows = [(i // 2 * 2 if i > 5 else i, t, ["x", "y", None, ""][i % 4]) for i, t in enumerate(texts)]
    rows += [(None, prose(1, 60), "x"), (None, None, None), (3, "", "y"), (3, "", "y")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, failed int")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (6, 0, 1), (8, None, 1), (10, 1, None), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in filter_audit(docs, labels).collect()} == replay(rows, {2, 10}, {6, 8})
    assert filter_audit(docs.limit(0), labels).count() == 0
    assert filter_audit(docs, labels.limit(0)).count() == 3 * 600


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_audit_of_stored_documents(spark, name):
    root = data_root(name)
    rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    labels = spark.read.parquet(f"{root}/labels.parquet").collect()
    expected = replay(rows, {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1})
    assert {tuple(r) for r in document_filter_audit(spark, root).collect()} == expected


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(BLANKS, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def close_groups(rows: list[tuple]) -> set[tuple]:
    """doc_id, fingerprint and least linked doc_id by comparing all pairs."""
    prints = np.array([plain_fingerprint(text) for _, text in rows], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 3
    ids = np.array([i for i, _ in rows])
    least = ids.copy()
    while True:
        new = np.where(linked, least, ids.max()).min(axis=1)
        if (new == least).all():
            return {(int(i), f"{int(p):016x}", int(c)) for i, p, c in zip(ids, prints, least, strict=True)}
        least = new


def test_fingerprints_and_components_are_those_of_brute_force(spark):
    base = prose(9, 300).split()
    near = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(0, 300, 3)]
    rows = list(enumerate([*ODD_TEXTS, " ".join(base), " ".join(base).upper(), *near, "É a", "é a", "a\x1cb c", "x " * 400]))
    found = simhash_components(spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, bits int"))
    expected = close_groups(rows)
    assert {tuple(r) for r in found.collect()} == expected and len({c for *_, c in expected}) < len(rows) - 50
    assert simhash_components(documents(spark, [])).count() == 0
    unnamed = simhash_components(documents(spark, {None: "a b c d", 4: "A b c d"})).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in unnamed) == [(0, 4), (4, 4)]


def test_components_of_stored_documents(spark):
    root = data_root("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert {tuple(r) for r in document_simhashes(spark, root).collect()} == close_groups(rows)


def test_close_fingerprints_share_a_key():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 2**64, 4000, np.uint64)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << draw.integers(0, 64, 4000, np.uint64)
    keys = []
    for side in (one, other):
        keys.append(defaultdict(set))
        for row, key in zip(*keys_of(side), strict=True):
            keys[-1][int(row)].add(int(key))
    assert all(keys[0][i] & keys[1][i] for i in range(4000)) and max(map(len, keys[0].values())) <= 26


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    without = defaultdict(set)  # words that are equal once a letter is left out or its place left open
    for word in counts:
        for i in range(len(word)):
            for hole in ("", "?"):
                without[word[:i] + hole + word[i + 1:]].add(word)
        without[word].add(word)
    near = defaultdict(set)
    for group in without.values():
        for a in group:
            near[a] |= {b for b in group if one_edit_apart(a, b)}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, form, root, n, len(near[word]), counts[form] if form else None))
    return rows


def test_forms_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    words = {"".join(draw.choice(list("abé"), draw.integers(6, 9))) for _ in range(900)} | {"aaaaaa", "aaaaaaa", "b" * 300, "b" * 301}
    counts = {w: int(5 ** draw.integers(1, 7)) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {tuple(r) for r in spelling_forms(rows).collect()}
    assert found == plain_forms(counts) and max(map(len, (r[0] for r in found))) == 301
    assert spelling_forms(rows.limit(0)).count() == 0


def test_runs_and_slips(spark):
    texts = [*ODD_TEXTS, "Don't StÖP×it, 12ab", "x" * 120_000 + " yes", ("ab " * 40_000) + "end"]
    docs = documents(spark, texts).withColumn("run", F.lit("clash"))
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            expected[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    slipped = runs_of_letters(docs).select(with_slips(F.col("doc_id"), F.col("run")).alias("word"))
    assert {r.word: r["count"] for r in slipped.groupBy("word").count().collect()} == expected
    assert frequent_words(slipped.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_forms_of_stored_documents(spark, name):
    counts = Counter()
    for r in spark.read.parquet(f"{data_root(name)}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in document_spellings(spark, data_root(name)).collect()} == plain_forms(counts)

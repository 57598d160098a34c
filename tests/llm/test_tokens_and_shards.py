"""Token files, packing and shards: exact round trips, every capacity held, gapless slots."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from classfund.llm.packing import Limits, best_fit, packed_sequences
from classfund.llm.sharding import jump_shards, shard_of, with_slots
from classfund.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from classfund.llm.tokens import WordEncoder, read_vocabulary

from .texts import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_vocabulary())


def test_word_by_word_ids_are_those_of_the_whole_text(encoder):
    for text in [*ODD_TEXTS, "Don't STOP, it's 12.5% off!", "ΟΔΟΣ straße ÀÉ", "éa x"]:
        assert encoder.encode(text) == (encoder.encode_whole(text) if text else b"")


def test_words_share_the_ids_of_their_parts(monkeypatch):
    encoder, asked = WordEncoder(read_vocabulary()), []

    class Model:
        def tokenize(self, part, model=encoder.model):
            asked.append(part)
            return model.tokenize(part)

    monkeypatch.setattr(encoder, "model", Model())
    text = "Class class, CLASS. class! (class) Class, été Été, ÉTÉ."
    assert encoder.encode(text) == encoder.encode_whole(text)
    assert len(asked) == len(set(asked)) == 7


@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), max_size=400))
def test_blocks_come_back_unchanged(ids):
    assert decode_ids(encode_ids(np.array(ids, np.uint32))).tolist() == ids


def test_token_files_hold_all_texts_in_order(spark, encoder):
    rows = dict(zip([7, 3, None, 12, 5, 0, 1, 20, 21, 22, 4], ODD_TEXTS, strict=True))
    read = sorted(read_token_files(write_token_files(documents(spark, rows), read_vocabulary(), 2)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, *sorted(k for k in rows if k is not None)]
    start = 0
    for row in read:
        assert row.start == start and bytes(row.ids) == encoder.encode(rows[row.doc_id]) + bytes([2, 0, 0, 0])
        start += len(row.ids) // 4
    assert read_token_files(write_token_files(documents(spark, []), read_vocabulary(), 2)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_holds_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    limits = Limits(tokens=100, documents=3, attention=6000, rule=rule)
    with pytest.raises(ValueError):
        best_fit(lengths, limits)  # a piece of 100 tokens costs more than 6000
    lengths = np.minimum(lengths, 70)
    placed = best_fit(lengths, limits)
    assert np.bincount(placed, lengths).max() <= 100 and np.bincount(placed).max() <= 3
    assert np.bincount(placed, lengths**2).max() <= 6000
    lengths = lengths[lengths <= 50]
    free = best_fit(lengths, Limits(tokens=100, documents=500, attention=10**6, rule=rule))
    assert free.max() + 1 <= -(-lengths.sum() // 100) * 1.1


def test_packed_pieces_join_to_the_texts(spark, encoder):
    rows = packed_sequences(documents(spark, ODD_TEXTS), read_vocabulary(), Limits()).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        texts[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, len(row.ids) // 4))
    assert {i: b"".join(ids for _, ids in sorted(p)) for i, p in texts.items()} == {
        i: encoder.encode(t) + bytes(4) for i, t in enumerate(ODD_TEXTS)}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed_sequences(documents(spark, []), read_vocabulary(), Limits()).count() == 0


def test_a_new_shard_only_takes_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 40_000).astype(np.uint64)
    before, after = jump_shards(keys, 40), jump_shards(keys, 41)
    assert set(after[before != after]) == {40} and 0.02 < (before != after).mean() < 0.03
    assert np.bincount(before, minlength=40).min() > 850 and (jump_shards(keys, 1) == 0).all()


def test_slots_have_no_gaps(spark):
    rows = documents(spark, {i: prose(i, 3) for i in range(300)}).unionByName(documents(spark, {None: None}))
    placed = with_slots(rows.repartition(7).withColumn("shard", shard_of(rows["doc_id"] % 5, 3)), "shard").collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert len(placed) == 301 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert with_slots(documents(spark, []), "lang").count() == 0

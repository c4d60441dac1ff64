"""Packing into few sequences: the plan against the least possible number, and all ids in place."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm.tight_packing import Plan, best_fit, fullest, pack_tightly

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_set_is_the_dearest_of_those_that_fill_best():
    sizes = np.array([9, 7, 6, 5, 4, 3])
    prices = np.array([9.0, 7, 6, 5.5, 4.2, 3])
    assert sorted(sizes[fullest(sizes, prices, 12)].tolist()) == [3, 4, 5]
    assert fullest(np.array([9]), np.array([1.0]), 8) == []


@pytest.mark.parametrize("seed", range(6))
def test_every_piece_has_its_own_place(seed):
    rng = np.random.default_rng(seed)
    capacity = 64
    lengths = rng.integers(1, capacity + 1, 10 ** (seed % 5 + 1))
    counts = np.bincount(lengths, minlength=capacity + 1)
    plan = Plan(counts, capacity)
    all_lengths = np.repeat(np.arange(capacity + 1), counts)
    numbers = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.place(all_lengths, numbers)
    filled = np.bincount(sequence, all_lengths, minlength=plan.sequences)
    assert filled.max() <= capacity and filled.min() > 0 and len(filled) == plan.sequences
    order = np.lexsort((offset, sequence))
    ends = (offset + all_lengths)[order][:-1]
    follows = np.diff(sequence[order]) == 0
    assert (offset[order][1:][follows] == ends[follows]).all() and (offset[order][1:][~follows] == 0).all()


@pytest.mark.parametrize("factor", [1, 1000])
def test_as_few_sequences_as_tokens_allow(factor):
    lengths = np.minimum(np.random.default_rng(1).lognormal(6.3, 1.2, 40_000).astype(int) + 1, 4095)
    counts = np.bincount(lengths, minlength=4097) * factor
    least = -(-(counts * np.arange(4097)).sum() // 4096)
    assert Plan(counts).sequences <= 1.001 * least


def test_best_fit_puts_a_piece_where_the_least_room_stays():
    counts = np.bincount([6, 5, 4, 3], minlength=11)
    assert sorted(best_fit(counts, 10)) == [(1, (5, 3)), (1, (6, 4))]


def test_pieces_hold_all_ids(spark):
    from tokenizers import Tokenizer

    # made-up texts: null, empty, repeated rows, one longer than a sequence, a clashing column
    long = " ".join(f"word{i % 97} is here," for i in range(3000))
    rows = [(1, None, 1), (2, "", 1), (3, "a few words", 1), (3, "a few words", 1), (4, long, 1), (5, "Ein Satz\nmehr.", 1)]
    docs = spark.createDataFrame(rows * 2, "doc_id int, text string, length int").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = pack_tightly(docs, TOKENIZER).collect()
    texts = {i: t or "" for i, t, _ in rows}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        pieces = [r for r in found if r.doc_id == doc_id]
        assert len(pieces) == -(-len(ids) // 4096) * 2 * sum(i == doc_id for i, _, _ in rows)
        for r in pieces:
            assert r.start == 4096 * r.piece and r.length == min(4096, len(ids) - r.start)
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start : r.start + r.length]
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096 and len(sequences) == -(-sum(sequences.values()) // 4096)
    assert pack_tightly(docs.where(F.lit(False)), TOKENIZER).count() == 0

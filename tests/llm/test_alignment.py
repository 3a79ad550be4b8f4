"""Aligned vocabularies against tokenizing whole texts and comparing all tokens; texts are made up."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cartwright.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def texts():
    rng = random.Random(6)
    parts = ["the", "international", " ", "  ", "\n", "\n\n", "\t", "\r\n", "don't", "x=1;", "漢字", "é", "😀", " ", "　",
             "<|endoftext|>", "<s>", "<0x41>", "</s>", "unk", "1234", "_", "\x00", "​", "á", "ﬁ", ";\r", "'s", "▁"]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "\n", "  a", "a ", "a \n", "▁", *mixed, *mixed[:9], "many words " * 3000]


def whole_text_alignment(rows):
    """The documented columns by tokenizing each text in one go."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    found, holders = {}, Counter()
    for doc_id, text in rows:
        whole, links, groups, ids = f" {text}".encode(), [], [], ([], [])
        if text:
            a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
            if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
                ids = a, b
        spans = [[(i, end - len(t), end) for (i, t), end in zip(tokens, np.cumsum([len(t) for _, t in tokens]))] for tokens in ids]
        cuts = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
        inside = [defaultdict(list), defaultdict(list)]
        for side in (0, 1):
            for i, _, end in spans[side]:
                inside[side][np.searchsorted(cuts, end)].append(i)
        groups = [",".join(map(str, inside[0][g])) + "|" + ",".join(map(str, inside[1][g])) for g in range(len(cuts))]
        start = 0
        for i, lo, hi in spans[0]:
            while start < len(spans[1]) and spans[1][start][2] <= lo:
                start += 1
            at = start
            while at < len(spans[1]) and spans[1][at][1] < hi:
                links.append((i, spans[1][at][0]))
                at += 1
        found[doc_id] = (len(ids[0]), len(ids[1]), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if groups else "")
        holders.update(set(links))
    highest = defaultdict(int)
    for (i, _), count in holders.items():
        highest[i] = max(highest[i], count)
    return {doc_id: (n_a, n_b, n_groups, len(links), sum(holders[p] == highest[p[0]] for p in links),
                     sum(holders[p] for p in links), digest)
            for doc_id, (n_a, n_b, n_groups, links, digest) in found.items()}


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_links_equal_comparing_all_tokens(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_POSTINGS", block)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' pair", "1 block").repartition(3)
    got = alignment.align_vocabularies(docs, *PATHS).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == whole_text_alignment(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, "two")], "doc_id long, text string")
    got = sorted(map(tuple, alignment.align_vocabularies(docs, *PATHS).collect()), key=str)
    assert got[0] == got[1] and got[0][:7] == (1, 2, 2, 2, 2, 2, 5) and got[2][5:7] == (1, 3)
    assert alignment.align_vocabularies(docs.where("false"), *PATHS).count() == 0


def test_posting_lists_give_back_documents_and_multiplicities():
    rng = np.random.default_rng(1)
    size = 1000
    held = np.unique(np.stack([rng.choice([3, 4, 9], 1500, p=[0.8, 0.19, 0.01]), rng.integers(0, size, 1500)]), axis=1)
    times = rng.choice([1, 1, 2, 70], held.shape[1])
    shuffled = rng.permutation(held.shape[1])
    lists = alignment.invert(held[0][shuffled], held[1][shuffled], times[shuffled], size).to_pydict()
    docs, often = alignment.read_lists(np.array(lists["holders"]), lists["docs"], lists["planes"], size)
    assert lists["pair"] == [3, 4, 9] and docs.tolist() == held[1].tolist() and often.tolist() == times.tolist()
    assert lists["links"] == [int(times[held[0] == pair].sum()) for pair in (3, 4, 9)]

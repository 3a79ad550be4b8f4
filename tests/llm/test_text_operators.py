"""Operators over document texts against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from cartwright.llm import jaccard, language, packing, pieces, substrings, suffixes, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_texts(seed=3):
    """Random word texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    near = []
    for text in base[:12]:
        cut = text.split(" ")
        for _ in range(rng.randint(1, 4)):
            cut[rng.randrange(len(cut))] = rng.choice(words)
        near.append(" ".join(cut))
    shared = [f"{a} {passage} {b}" for a, b in zip(base[20:28], base[30:38])]
    odd = [None, "", "   \n", "one", "ONE", "one two three", "a " * 300, "漢字 かな 😀", "x" * 5000]
    return base + base[:5] + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 9 == 0 else "en", "s", None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def no_rows(spark):
    return spark.createDataFrame([], COLUMNS)


def test_every_token_is_packed_once_without_gaps(spark, docs):
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    got = packing.pack(docs, path, 256).collect()
    for doc_id, text in texts_of(docs).items():
        ids = b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        mine = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in mine] == [sum(p.length for p in mine[:i]) for i in range(len(mine))]
        assert sum(r.length for r in mine) == len(ids) // 4
        assert all(r.length == 256 for r in mine[1:])
        assert all(zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32 for r in mine)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 2
    assert packing.pack(no_rows(spark), path).count() == 0


def linked_groups(texts, width, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, text in texts.items():
        words = text.translate(fold).split()
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    group = {d: d for d in texts}
    for _ in texts:
        changed = False
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least = min(group[a], group[b])
                    changed |= group[a] != least or group[b] != least
                    group[a] = group[b] = least
        if not changed:
            break
    return {d: (len(sets[d]), group[d]) for d in texts}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 50)])
def test_jaccard_groups_equal_comparing_all_pairs(docs, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, width, percent).collect()}
    assert got == linked_groups(texts_of(docs), width, percent)


def test_one_document_of_each_group_stays(spark, docs):
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = linked_groups(texts_of(docs), 5, 80)
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, group) in groups.items() if d == group}
    assert jaccard.near_duplicates(no_rows(spark)).count() == 0


def covered_by_repeats(units, windows_of, window):
    gone = [False] * len(units)
    for i in range(len(units) - window + 1):
        if windows_of(i):
            gone[i:i + window] = [True] * window
    return gone


def test_repeated_word_passages_equal_brute_force(spark, docs):
    window, count, words = 12, {}, {d: t.encode().split() for d, t in texts_of(docs).items()}
    for w in words.values():
        for i in range(len(w) - window + 1):
            count[tuple(w[i:i + window])] = count.get(tuple(w[i:i + window]), 0) + 1
    got = {r.doc_id: r for r in substrings.without_repeats(docs, window).collect()}
    for d, w in words.items():
        gone = covered_by_repeats(w, lambda i: count[tuple(w[i:i + window])] > 1, window)
        kept = b" ".join(x for x, g in zip(w, gone) if not g).decode()
        assert (got[d].n_words, got[d].n_removed, got[d].kept_text) == (len(w), sum(gone), kept)
    assert substrings.without_repeats(no_rows(spark)).count() == 0


@pytest.mark.parametrize("rivals", [5000, 1])
def test_earlier_byte_strings_equal_brute_force(spark, docs, rivals, monkeypatch):
    monkeypatch.setattr(suffixes, "RIVALS_PER_TASK", rivals)
    window, seen = 40, set()
    got = {r.doc_id: r for r in suffixes.without_earlier_strings(docs, window).collect()}
    for d, text in sorted(texts_of(docs).items()):
        data = text.encode()

        def earlier(i):
            known = data[i:i + window] in seen
            seen.add(data[i:i + window])
            return known

        gone = covered_by_repeats(data, earlier, window)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        row = got[d]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()
    assert suffixes.cut_earlier_strings(docs, window).columns == docs.columns
    assert suffixes.cut_earlier_strings(no_rows(spark)).count() == 0


def test_pieces_decode_to_the_text_and_vary_with_the_seed(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = texts_of(docs)
    runs = []
    for dropout, seed in ((0.0, 0), (0.2, 1), (0.2, 2)):
        rows = pieces.decode_pieces(pieces.encode_pieces(docs, path, dropout, seed), path).collect()
        assert {r.doc_id: r.text for r in rows} == texts
        runs.append({r.doc_id: bytes(r.piece_ids) for r in rows})
    assert runs[1] != runs[2] and runs[0] != runs[1]
    usual = SentencePieceProcessor(model_file=path)
    assert all(list(memoryview(runs[0][d]).cast("I")) == usual.encode(t) for d, t in texts.items())


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Made-up texts of two invented languages with their own syllables; some are unlabelled.
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "olt", "umf"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang if i % 11 else None)
            for i in range(200) for lang in ["aa" if i % 3 else "bb"]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", "bb"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    apart = language.held_out(4, 2)
    model = language.train(docs.where(~apart), 50)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 3 else "bb") and got[i].lang_score > 0.8 for i in range(200))
    assert all((got[i].lang_pred, got[i].lang_score) == ("und", 0.0) for i in (900, 901, 902))
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == set(range(200))
    nothing = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_toxicity_learns_from_document_labels_and_finds_the_sentence(spark):
    # Made-up words; "vilewort" stands for an insult.
    rng = random.Random(2)
    words, rows, labels = [f"word{c}{d}" for c in "abcdef" for d in "ghijkl"], [], []
    for i in range(300):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(5)]
        if i % 4 == 0:
            sentences[i % 5] += " vilewort"
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(901, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks.where(~language.held_out(5, 0)))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i].toxicity >= 0.5) == (i % 4 == 0) for i in range(300))
    assert all(got[i].worst_sentence == i % 5 for i in range(0, 300, 4))
    assert got[900].toxicity < 0.01 and got[901].toxicity < 0.01
    assert toxicity.keep_clean(docs, model).count() == 302 - 75
    unlabelled = toxicity.train(docs, marks.where("false"))
    assert toxicity.keep_clean(docs, unlabelled).count() == 302


@pytest.mark.parametrize("rivals", [5000, 1])
def test_rows_delivered_again_lose_no_more_bytes(docs, rivals, monkeypatch):
    monkeypatch.setattr(suffixes, "RIVALS_PER_TASK", rivals)
    once = {r.doc_id: r for r in suffixes.without_earlier_strings(docs, 40).collect()}
    again = suffixes.without_earlier_strings(docs.unionByName(docs.where("doc_id % 3 > 0")), 40).collect()
    assert len(again) > len(once)
    assert all(r == once[r.doc_id] for r in again)


def test_long_texts_without_suspect_words_are_clean(spark):
    # Made-up words; "vilewort" stands for an insult.
    texts = [f"some plain words {i}. more of them" + " vilewort" * (i % 2) for i in range(200)]
    model = toxicity.fit(texts, np.arange(200) % 2)
    lines = "a short line\n" * 50_000
    docs = spark.createDataFrame([(1, lines), (2, lines + "you vilewort"), (3, "a short line")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert got[1] == got[3] == 0 and got[2] >= 0.5
    only_toxic = toxicity.fit(texts[1::2], np.ones(100, dtype=int))
    assert toxicity.keep_clean(docs, only_toxic).count() == 0


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (None, b), (None, c), (None, c + " end"), (4, None), (4, None),
            (5, a), (5, d)]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sum(r.doc_id is None and r.text.startswith(c) for r in kept) == 1
    assert sorted((r.doc_id, r.text or "") for r in kept if r.doc_id) == [(1, a), (3, b), (4, ""), (5, d)]
    assert len(kept) == 5


def test_occurrences_of_one_word_are_split_in_several_ways(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    same = spark.createDataFrame([(i, " ".join(["international"] * 50)) for i in range(4)], "doc_id long, text string")
    first, again = ({r.doc_id: bytes(r.piece_ids) for r in pieces.encode_pieces(rows, path, 0.2, 1).collect()}
                    for rows in (same, same.repartition(3)))
    assert first == again and len(set(first.values())) == 4
    codec = pieces.PieceCodec(path, 0.2, 1)
    assert len({codec.encode("international", doc_id) for doc_id in range(200)}) > 5


def merged_one_by_one(codec: pieces.PieceCodec, word: str, first: int, later: int) -> list[str]:
    """Plain merge loop: look at every pair of neighbours, take the best one or skip it for good."""
    parts, passed, merges, skips = [(i, c) for i, c in enumerate(word)], set(), first, 0
    while True:
        pairs = [(codec._ranks[a[1] + b[1]], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                 if a[1] + b[1] in codec._ranks and (a, b) not in passed]
        if not pairs:
            return [part for _, part in parts]
        _, i, a, b = min(pairs)
        if merges:
            parts[i:i + 2] = [(a[0], a[1] + b[1])]
            merges -= 1
        else:
            passed.add((a, b))
            skips += 1
            merges = later if skips == 1 else codec._merges_before_skip(word, [first, later, skips])


def test_words_merged_together_are_split_as_by_a_plain_loop():
    # Made-up words of many lengths, with repeated spaces, literal U+2581 and characters without a piece.
    rng = random.Random(4)
    letters = ["a", "e", "n", "th", "ing", "tion", "er", "é", "▁", "  ", "猫", "\U0001f600", ".", "\n"]
    texts = [" ".join("".join(rng.choices(letters, k=rng.choice([1, 3, 6, 12, 40]))) for _ in range(30))
             for _ in range(40)] + ["", "international" * 200]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for dropout in (0.0, 0.3, 1.0):
        codec = pieces.PieceCodec(path, dropout, 7)
        found = codec.encode_all(texts, list(range(len(texts))))
        assert [codec.decode(ids) if ids else "" for ids in found] == texts
        assert found == [codec.encode(text, i) for i, text in enumerate(texts)]
        for i, text in enumerate(texts[:-1]):
            marked = (" " + text).replace("▁", pieces.LITERAL_SPACE_MARK).replace(" ", "▁") if text else ""
            words = re.findall("▁*[^▁]+|▁+", marked)
            sizes = np.array([len(word) for word in words], dtype=np.int64)
            skips = codec._skips(np.array([i]), np.array([len(words)]), sizes)
            expected = []
            for word, first, later in zip(words, *(a.tolist() for a in skips)):
                for part in merged_one_by_one(codec, word, first, later):
                    raw = part.replace(pieces.LITERAL_SPACE_MARK, "▁").encode()
                    expected += [codec._ids[part]] if part in codec._ids else [codec._byte_ids[b] for b in raw]
            assert list(memoryview(found[i]).cast("I")) == expected


def test_words_that_occur_once_are_not_merged_one_by_one(monkeypatch):
    # Made-up words, all different, so that nothing can be remembered from an earlier one.
    rng = random.Random(6)
    text = " ".join({"".join(rng.choices("aeinorst", k=rng.randint(5, 12))) for _ in range(5000)})
    alone, segment = [], pieces.PieceCodec._segment
    monkeypatch.setattr(pieces.PieceCodec, "_segment", lambda self, *a: alone.append(a) or segment(self, *a))
    codec = pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert codec.decode(codec.encode(text, 1)) == text
    assert len(alone) < 50


def test_near_copies_of_one_text_are_found_through_leaders_and_all_blocks(spark):
    # Made-up copies of one text with a few changed words each; many pairs of copies do not link directly.
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = {0: None, 1: " ".join(base)}
    for i in range(2, 60):
        words = list(base)
        for _ in range(rng.randint(3, 9)):
            words[rng.randrange(300)] = f"x{rng.randrange(5000)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    expected = linked_groups({d: t or "" for d, t in texts.items()}, 4, 85)
    for blocks in (jaccard.JOINED_BLOCKS, None):
        got = jaccard.near_duplicates(docs, 4, 85, blocks).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_near_copies_too_far_apart_to_link_are_not_compared_in_pairs(spark):
    # Made-up members: all sets share most of them, and only two sets share their own ones as well.
    shared = list(range(1000, 1080))
    sets = [(i, shared + [10_000 + 20 * max(i, 1) + j for j in range(20)]) for i in range(200)]
    members = spark.createDataFrame([(i, len(s), s) for i, s in sets], "node long, n long, members array<long>")
    placed = members.selectExpr("1L AS key", "node", "node AS component")
    got = jaccard._sharing_rare_members(placed, members, 85).collect()
    assert [(r.src, r.dst) for r in got] == [(0, 1)]


def test_the_plan_for_rare_members_reads_each_side_once(spark):
    members = spark.createDataFrame([(1, 2, [5, 6]), (2, 2, [5, 6])], "node long, n long, members array<long>")
    placed = members.selectExpr("1L AS key", "node", "node AS component")
    pairs = jaccard._sharing_rare_members(placed, members, 85)
    assert pairs._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert [(r.src, r.dst) for r in pairs.collect()] == [(1, 2)]


def test_a_sketch_never_shows_more_differences_than_the_sets_have():
    rng = np.random.default_rng(2)
    for size in (1, 64, 65, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.append(one[size // 10:], rng.integers(0, 1 << 63, size // 10, dtype=np.uint64))
        a, b = jaccard.parity_sketch(one), jaccard.parity_sketch(other)
        assert len(a) == len(b) and 64 * len(a) >= size
        assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= len(np.setxor1d(one, other))

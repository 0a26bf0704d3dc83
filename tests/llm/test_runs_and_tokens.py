"""Periodic runs, token alignment and byte-pair encoding against brute force and the tokenizer libraries, on invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.llm import alignment, byte_pairs, runs
from cardwise.llm.jobs import periodic_runs
from cardwise.llm.numbering import stored

ODD = [(1, None), (2, ""), (3, " \n "), (4, "a"), (4, "a"), (5, "é ß 😀\n\nx"), (6, "word " * 30_000), (7, "x" * 20_000), (-8, None)]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, rows):
    """With columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("other") for c in ("runs", "ids", "links", "groups", "row", "__text2")})


def brute_runs(words: list[str], fewest: int, times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= max(fewest, times * period):
                found.setdefault((start, i), period)
            i += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(rng: random.Random) -> str:
    letters, words = "abcdefgh"[: rng.randint(1, 5)], []
    for _ in range(rng.randint(1, 4)):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 7))]
        words += (part * rng.randint(1, 7))[: rng.randint(1, 40)] + [rng.choice(letters) for _ in range(rng.randint(0, 4))]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("fewest, times", [(6, 4), (5, 3), (12, 3)])
def test_runs_match_brute_force(spark, fewest, times):
    rng = random.Random(3)
    rows = ODD + [(10 + i, repetitive(rng)) for i in range(1500)]
    got = runs.find_runs(documents(spark, rows), fewest=fewest, times=times).collect()
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(sorted(rows, key=str), sorted(got, key=lambda r: str((r["doc_id"], dict(rows)[r["doc_id"]])))):
        words = (text or "").split()
        if len(words) > 1000:
            assert [tuple(r) for r in row["runs"]] == [(0, 30_000, 1)] and row["collapsed"] == "word"
            continue
        want = brute_runs(words, fewest, times)
        dropped = {i for a, n, p in want for i in range(a + p, a + n)}
        assert [tuple(r) for r in row["runs"]] == want
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digest_names_the_most_repeated_run(spark):
    rows = [(1, "a b a b a b a b x c c c c c c c y d d d d d d d"), (2, "nothing here"), (3, None)]
    got = {r["doc_id"]: r for r in periodic_runs(documents(spark, rows)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[:6] == (1, 3, 9, 7, 1, 7000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,7,1\n17,7,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"a b x c y d").hexdigest()
    assert tuple(got[2])[:7] == (2, 0, None, None, None, None, empty) and got[3]["collapsed_sha256"] == empty


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_text(rng: random.Random) -> str:
    parts = ["the ", "ing", "token", "alignment ", "'", "'s", "'re", "'ll", "r", "v", "l", " ", "  ", "\n", "\t", "1", "٣", "é", "!", "日本", "　", "😀",
             "<|endoftext|>", "▁", "unbelievably", "\r", "\x1c"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))


def test_alignment_matches_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    rng = random.Random(5)
    rows = [r for r in ODD if r[0] != 6] + [(10 + i, mixed_text(rng)) for i in range(600)]
    names = [tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")]
    side_a, side_b = Tokenizer.from_file(names[0]), sentencepiece.SentencePieceProcessor(model_file=names[1])
    side_a.encode_special_tokens = True
    pair = alignment.TokenPair(*names)

    def ends(ids, side):
        return np.cumsum(side.sizes[ids]).tolist(), b"".join(side.flat[side.starts[i]: side.starts[i] + side.sizes[i]].tobytes() for i in ids)

    want, held = [], Counter()
    for doc_id, text in rows:
        a, b = side_a.encode(" " + (text or ""), add_special_tokens=False).ids, side_b.encode(text or "")
        (ends_a, bytes_a), (ends_b, bytes_b) = ends(a, pair.side_a), ends(b, pair.side_b)
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            want.append((doc_id, 0, 0, 0, 0, "", Counter()))
            continue
        groups, at = [], 0
        for cut in sorted({*ends_a} & {*ends_b}):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, of) if at < e <= cut) for ids, of in ((a, ends_a), (b, ends_b))))
            at = cut
        links = Counter((a[np.searchsorted(ends_a, e)], b[np.searchsorted(ends_b, e)]) for e in {*ends_a} | {*ends_b})
        held.update(links.keys())
        want.append((doc_id, len(a), len(b), len(groups), sum(links.values()), ";".join(groups), links))

    aligned = stored(alignment.align_texts(documents(spark, rows), *names).withColumn("row", F.monotonically_increasing_id()), "aligned")
    got = sorted(aligned.collect(), key=lambda r: (r["doc_id"], r["groups"]))
    want.sort(key=lambda w: (w[0], w[5]))
    assert [(r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) for r in got] == [w[:6] for w in want]
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    for limit in (1_000_000, 5):  # most pairs broadcast, or most of them shuffled
        alignment.FREQUENT_LINKS, before = limit, alignment.FREQUENT_LINKS
        weights = {r["row"]: (r["n_best"], r["count_sum"]) for r in alignment.weigh_links(aligned, "row").collect()}
        alignment.FREQUENT_LINKS = before
        for r, w in zip(got, want):
            assert weights.get(r["row"], (0, 0)) == (sum(n for p, n in w[6].items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in w[6].items()))


def test_byte_pairs_match_the_library(spark):
    import tiktoken

    rng = random.Random(7)
    rows = ODD + [(10 + i, mixed_text(rng)) for i in range(3000)] + [(9, "Ᲊ " + "=-" * 3000)]
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=byte_pairs.BytePairs(path).ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(documents(spark, rows), path)
    got = byte_pairs.encode_texts(documents(spark, rows), path, decode=True).collect()
    assert sorted((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in got) == sorted(
        (i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows)
    again = byte_pairs.decode_tokens(encoded, path).collect()
    assert sorted((r["doc_id"], bytes(r["decoded"])) for r in again) == sorted((i, (t or "").encode()) for i, t in rows)


def test_a_range_of_bytes_is_decoded_from_its_tokens(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(documents(spark, [(1, "one two three four five")]), path)
    assert bytes(byte_pairs.decode_tokens(encoded, path, first_byte=4, last_byte=12).first()["decoded"]) == b" two three"


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    assert periodic_runs(none).count() == 0
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(none, path), path).count() == 0
    aligned = stored(alignment.align_texts(none, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")), "aligned")
    assert aligned.count() == 0 and alignment.weigh_links(aligned, "doc_id").count() == 0

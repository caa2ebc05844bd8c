"""Aligned tokens against whole texts encoded by both libraries and compared pair by pair."""

import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm import token_alignment
from tidepool.llm.token_alignment import align

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, by loops over all token pairs."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    shown = [x for x in range(256) if 33 <= x < 127 or 161 <= x < 173 or 174 <= x]
    byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}
    rows = []
    for text in texts:
        if not text:
            rows.append(None)
            continue
        raw, sides = f" {text}".encode(), []
        for ids, entry in ((a.encode(f" {text}", add_special_tokens=False).ids, lambda x: bytes(byte[c] for c in a.id_to_token(x))),
                           (b.encode(text), lambda x: bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x)
                            else b.id_to_piece(x).replace("▁", " ").encode())):
            at, spans = 0, []
            for x in ids:
                spans.append((x, at, at + len(entry(x))))
                at = spans[-1][2]
            sides.append((spans, b"".join(map(entry, ids))))
        if sides[0][1] != raw or sides[1][1] != raw:
            rows.append(None)
            continue
        first, second = sides[0][0], sides[1][0]
        links = [(x, y) for x, s, e in first for y, t, f in second if s < f and t < e]
        ends, groups = sorted({e for _, _, e in first} & {e for _, _, e in second}), []
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(x) for x, s, e in side if start <= s and e <= end) for side in (first, second)))
        rows.append((len(first), len(second), links, groups))
    held, best = Counter(p for r in rows if r for p in set(r[2])), defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (r[0], r[1], len(r[3]), len(r[2]), sum(held[p] == best[p[0]] for p in r[2]),
                                                      sum(held[p] for p in r[2]), ";".join(r[3])) for r in rows]


def texts():
    rnd = random.Random(5)
    pool = ["the", "Thatblere", " ", "  ", " ", " ", "\n\n", "\t", "'s", " 'll", "12345", "é", "ß à", "日本語", "🙂", "$$$ ", "<|endoftext|>",
            "<0x41>", "\xa0", " ", "　 ", "’ “", "é", "aaaa ", "\x1c ", "the the the"]
    made = ["".join(rnd.choices(pool, k=rnd.randint(1, 40))) for _ in range(250)]
    return ["", None, " ", "  ", "a ", " a", "▁a b", "x" * 3000, "the the " * 700, *made, *made[:20]]


def test_equals_plain_alignment(spark, monkeypatch):
    rows = texts()
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align(df, *FILES).collect()}
    for k, expected in enumerate(plain_alignment(rows)):
        assert found[k] == expected, rows[k]


def test_blocks_and_segments_do_not_matter(monkeypatch):
    rows = texts()
    with open(FILES[0], "rb") as a, open(FILES[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    whole, _ = token_alignment._align_block(rows, aligner)
    monkeypatch.setattr(token_alignment, "_SEGMENT", 50)
    monkeypatch.setattr(token_alignment, "_CACHED_UNITS", 10)
    for k, text in enumerate(rows):
        part, _ = token_alignment._align_block([text], aligner)
        assert part["groups"][0] == whole["groups"][k] and part["n_groups"][0] == whole["n_groups"][k]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, n_a string")
    assert align(empty, *FILES).count() == 0
    twice = spark.createDataFrame([(1, "one", "x"), (1, "one", "x"), (None, "two", None), (3, None, None)], "doc_id bigint, text string, n_a string")
    out = align(twice, *FILES)
    assert out.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted((r.doc_id or 0, r.count_sum) for r in out.collect()) == [(0, 1), (1, 2), (1, 2), (3, 0)]

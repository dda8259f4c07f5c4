"""Encoding, decoding and aligning tokens, against the tokenizers' own libraries and plain loops."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwise.llm import alignment, bpe, packing

ODD = ["a", "b", " ", "\n", "'", "s", "'ll", "1", "!", "é", "日", "<|endoftext|>", "the", "-", "=", "  ", "\t", "\x85", " "]
DOCS = "doc_id long, text string, ids string, links int"


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(folder(bpe.VOCABULARY))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    short = ["".join(draw.choices(ODD, k=draw.randint(1, 60))) for _ in range(60)]
    long = [" " * 30_000, "\n" * 5000 + "x", "the" * 4000, "日本" * 3000, "-=" * 3000 + "'ll"]
    return [None, "", "x", "x", *short, *long]


def test_ids_equal_the_library_however_texts_are_cut(library, texts, monkeypatch):
    pairs = bpe.load(folder(bpe.VOCABULARY))
    for block in (5, 40, bpe.BLOCK):
        monkeypatch.setattr(bpe, "BLOCK", block)
        for text in texts[1:] if block > 5 else texts[1:64]:
            want = library.encode(text, add_special_tokens=False).ids
            assert pairs.encode(text).tolist() == want
            assert pairs.decode(np.array(want, int)) == library.decode(want, skip_special_tokens=False) == text


def test_tokens_that_split_characters_decode_like_the_library(library):
    draw, pairs = random.Random(4), bpe.load(folder(bpe.VOCABULARY))
    for _ in range(200):
        ids = [draw.randrange(50257) for _ in range(12)]
        assert pairs.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def merged(text, merges):
    """Tokens of a text by applying each merge in turn, from the left."""
    tokens = list(text)
    for left, right in merges:
        at = 0
        while at < len(tokens) - 1:
            if (tokens[at], tokens[at + 1]) == (left, right):
                tokens[at : at + 2] = [left + right]
            at += 1
    return tokens


def test_tokens_before_the_lookahead_never_change():
    draw = random.Random(5)
    for _ in range(60):
        known, merges = list("abc"), []
        while len(merges) < 8:
            pair = draw.choice(known), draw.choice(known)
            if "".join(pair) not in known:
                merges.append(pair)
                known.append("".join(pair))
        ahead = bpe.lookahead(merges)
        for _ in range(60):
            text, more = ("".join(draw.choices("abc", k=k)) for k in (40, 6))
            ends = lambda tokens: {e for e in np.cumsum([len(t) for t in tokens]).tolist() if e <= len(text) - ahead}
            assert ends(merged(text, merges)) == ends(merged(text + more, merges))


def test_round_trip_of_rows(spark, texts, library):
    rows = [(i // 2 if i else None, t, "x", 1) for i, t in enumerate(texts)]
    got = bpe.decode_texts(bpe.encode_texts(spark.createDataFrame(rows, DOCS))).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, *_ in rows]
    assert sorted(map(repr, got)) == sorted(f"Row(doc_id={i}, ids={ids}, text={t!r})" for i, ids, t in want)
    assert bpe.decode_texts(bpe.encode_texts(spark.createDataFrame([], DOCS))).count() == 0


def test_digests_of_the_documents_table(spark, tmp_path, texts, library):
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in bpe.token_round_trip(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_very_long_white_space_packs_with_the_ids_of_the_library(spark, library):
    rows = [(1, " " * 2_000_000), (2, "\n" * 2_000_000 + "x")]
    packed = packing.cut(spark.createDataFrame(rows, "doc_id long, text string"), folder(packing.VOCABULARY), 2048)
    pieces = sorted(packed.select("doc_id", "piece", "ids").collect())
    for key, text in rows:
        ids = np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == key), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 0]


def plain_alignment(text, library, pieces):
    """Groups and links of a text by looking every end up in the other list."""
    if not text:
        return None
    a = library.encode(f" {text}", add_special_tokens=False).ids
    b = pieces.encode(text)
    byte = {chr(c): b for c, b in zip(map(ord, bpe.byte_characters()), bpe.byte_characters().values())}
    sizes = [[len([byte[c] for c in library.id_to_token(i)]) for i in a], []]
    joined = b""
    for i in b:
        piece = pieces.id_to_piece(i)
        raw = bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        joined += raw
        sizes[1].append(len(raw))
    if joined != f" {text}".encode():
        return None
    ends = [np.cumsum(s).tolist() for s in sizes]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
        links.append((a[p - 1], b[q - 1]))
        i, j = p, q
    return a, b, groups, links


def test_alignment_equals_plain_loops(spark, tmp_path, texts, library):
    library = Tokenizer.from_file(folder(bpe.VOCABULARY))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=folder(alignment.PIECES))
    rows = [*texts[:40], "the cat sat on the mat", "The cat's <s> hat ▁ here", "the cat naïvely sat"]
    spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [plain_alignment(t, library, pieces) for t in rows]
    total = Counter(link for found in want if found for link in found[3])
    most = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    got = sorted(alignment.document_alignment(spark, str(tmp_path)).collect())
    assert len(got) == len(rows) and sum(found is not None for found in want) > 10
    for row, found in zip(got, want):
        if found is None:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, groups, links = found
        best = sum(total[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        assert tuple(row)[1:] == (len(a), len(b), len(groups), len(links), best, sum(total[x] for x in links), digest)


def test_alignment_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, links int").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0

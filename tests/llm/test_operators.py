"""Training-data operators on small made-up rows, against brute force or exact round trips."""

import base64
import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import contamination, lattice, packing, passages, quality, secrets, sharding, simhash, toxicity, warc
from tickwise.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node long, h1 string"


def documents(spark, rows):
    """A documents table whose last columns clash with names that operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60))) + ".") for i in range(60)]
    long = " ".join(draw.choices(words, k=9000))
    return rows + [(60, rows[3][1]), (61, rows[3][1]), (61, rows[3][1]), (62, None), (63, ""), (None, "w1 w2"), (64, long), (65, "é Ü\n\n w3")]


def test_jump_hash_moves_rows_only_into_the_new_shard(spark, texts):
    got = sharding.assign_shards(documents(spark, texts), 5).collect()
    assert len(got) == len(texts)
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.text_crc32 for r in got if r.doc_id == 65} == {zlib.crc32("é Ü\n\n w3".encode())}
    assert sharding.assign_shards(documents(spark, []), 5).count() == 0


def test_simhash_components_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 62, 40)
    nodes = {int(b) for b in base}
    for b in base[:10]:
        nodes |= {int(b) ^ (1 << int(i)) ^ (1 << int(j)) for i, j in draw.integers(0, 62, (30, 2))}
    crowded = int(base[0])  # enough one-bit neighbours to fill a grid cell beyond its limit
    nodes |= {crowded ^ (1 << i) ^ (1 << j) for i in range(0, 20) for j in range(20, 30)}
    table = spark.createDataFrame([(n, n) for n in nodes], "node long, smallest long")
    for bits in (1, 2):
        group = {n: n for n in nodes}
        changed = True
        while changed:
            changed = False
            for a in nodes:
                least = min(group[b] for b in nodes if (a ^ b).bit_count() <= bits)
                changed |= least < group[a]
                group[a] = min(least, group[a])
        found = simhash.smallest_member(table, simhash.fingerprint_links(table.select("node"), bits))
        assert {r.node: r.component_id for r in found.collect()} == group


def test_near_duplicates_keep_one_document(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got[60].component_id == got[61].component_id == 3
    assert got[62].fingerprint == "0" * 16 and got[63].component_id == 62
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == documents(spark, []).columns
    assert len(ids) == len(set(ids)) and {3, 62, None, 64} <= set(ids) and not {60, 61, 63} & set(ids)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_contamination_equals_brute_force(spark, texts):
    items = [(1, " ".join(texts[5][1].split()[:14])), (2, texts[66][1][:200]), (3, "w1 W2"), (4, None), (5, "?!"), (3, "w9")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in items:
        w = split(text)
        for at in range(max(1, len(w) - 9)) if w else []:
            phrases.setdefault(tuple(w[at : at + 10]), set()).add(item)
    want = []
    for doc, text in texts:
        w, hit, found = split(text), set(), set()
        for phrase, of in phrases.items():
            for at in range(len(w) - len(phrase) + 1):
                if tuple(w[at : at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found |= of
        want.append((doc, len(w), len(hit), sorted(found)))
    got = contamination.contamination(documents(spark, texts), table).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r[0], r[1], r[2], sorted(r[3] or [])) for r in got), key=key) == sorted(want, key=key)
    clean = [doc for doc, _, hits, _ in want if not hits]
    assert sorted((r.doc_id for r in contamination.drop_contaminated(documents(spark, texts), table).collect()), key=lambda d: (d is None, d or 0)) == sorted(clean, key=lambda d: (d is None, d or 0))
    assert contamination.contamination(documents(spark, texts), table.limit(0)).count() == len(texts)


def test_proximity_finds_words_in_any_order(spark):
    docs = documents(spark, [(1, "a x b y c"), (2, "c b a"), (3, "a b"), (4, "a x x x x b c")])
    items = spark.createDataFrame([(7, "a b c")], "item_id long, text string")
    got = contamination.proximity_matches(docs, items, 5).collect()
    assert {(r.doc_id, r.start) for r in got} == {(1, 0), (2, 0)}


def test_packing_is_gapless_and_exact(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.saved(packing.cut(documents(spark, texts), os.path.join(folder, packing.VOCABULARY), 256), "pieces")
    packed = packing.pack(pieces, 256)
    rows = packed.collect()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    long = b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 64)
    assert long == np.array(reference.encode(texts[-2][1], add_special_tokens=False).ids + [0], "<u4").tobytes()
    assert {len(r.ids) // 4 for r in packing.sequences(packed).collect()} == set(by_sequence.values())
    assert packing.pack_corpus(documents(spark, [])).count() == 0


def test_archives_return_every_page(spark):
    big = "<p>é</p>" * 300
    rows = [(1, "u1", big), (2, None, big), (5, "a\r\nb", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (None, "u", big), (7, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(warc.page_records(pages), new_work_dir(spark, "warc"))
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(rows)
    assert [got[f"urn:page:{i}"].refers_to for i in (1, 2, 5, 3)] == ["urn:page:5", "urn:page:5", None, None]
    for page, _, html in rows:
        record, payload = got[f"urn:page:{'' if page is None else page}"], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.record_type == "revisit" or record.payload == payload
    one = warc.read_records(index.filter("record_id = 'urn:page:3'")).collect()
    assert [bytes(r.payload) for r in one] == [b"small"]
    assert warc.read_records(warc.write_archives(warc.page_records(pages.limit(0)), new_work_dir(spark, "warc"))).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", 16)  # so that a crowded cell is split
    draw = np.random.default_rng(2)
    near = draw.standard_normal(16) + draw.standard_normal((50, 16)) * 0.08
    rows = [(i, v.astype("f4").tolist(), i % 2) for i, v in enumerate([*near, *draw.standard_normal((50, 16))])]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], None), (102, [0.0] * 16, 0), (103, [float("nan")] * 16, 0), (104, None, 0), (105, [None] * 16, 0), (106, [1.0], 0), (107, [], 0)]
    got = {r.vec_id: r for r in lattice.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] <= 100]
    unit = np.array([np.array(v, float) / np.linalg.norm(v) for _, v, _ in good])
    label = np.array([k for *_, k in good])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[i].n_links for i, *_ in good] == (linked.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(101, 108)) and len(got) == len(rows)
    assert got[100].component_id == got[0].component_id


def test_vectors_link_beside_vectors_of_other_lengths(spark):
    draw = np.random.default_rng(4)
    rows = []
    for i in range(600):
        one = draw.standard_normal(8 if i % 2 else 16)
        rows += [(2 * i, one.tolist(), 0), (2 * i + 1, (one + 0.001).tolist(), 0)]
    got = {r.vec_id: r for r in lattice.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert all(got[2 * i].n_links >= 1 and got[2 * i].component_id == got[2 * i + 1].component_id for i in range(600))


# The keys, tokens and passwords below are made up for this test.
def test_secrets_are_confirmed_by_structure():
    field = lambda tag, body: bytes([tag, 0x82]) + len(body).to_bytes(2) + body
    rsa = field(0x30, b"\x02\x01\x00" + b"".join(field(2, bytes([5] * 20)) for _ in range(8)))
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    key, token = base64.b64encode(rsa).decode(), f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.abc"
    kinds = lambda text: [k for k, *_ in secrets.find_secrets(text)]
    assert kinds(f"é {key} end") == ["key"] and kinds(rsa.hex()) == ["hex", "key"] and kinds(token) == ["token"]
    assert kinds(base64.b64encode(rsa[:-1]).decode()) == [] and kinds(part({"no": "algorithm here"}) + "." + part({"a": 1}) + ".x") == []
    assert secrets.find_secrets("é API_KEY: 'abcdef'") == [("assign", 2, 18)]
    assert kinds("secret: token:abcdef") == [] and kinds("AKIA" + "B" * 16) == ["access"] and kinds("AKIA" + "B" * 15) == []
    assert secrets.mask("a token=abcdef b") == "a [assign] b" and secrets.mask(None) is None and kinds("") == []


# The keys below have the structure of real ones, but are made up for this test.
def test_unpadded_keys_end_where_their_length_says():
    ed25519 = bytes.fromhex("302e020100300506032b657004220420") + bytes(range(32))
    rsa = b"\x30\x82\x00\xc5\x02\x01\x00" + b"".join(b"\x02\x16" + bytes([5] * 22) for _ in range(8)) + b"\x04\x00"
    openssh = secrets.OPENSSH + b"\0\0\0\x04none" * 2 + b"\0\0\0\0" + b"\0\0\0\x01" + b"\0\0\0\x20" + bytes(32) + b"\0\0\0\x26" + bytes(38)
    for key in (ed25519, rsa, openssh):
        assert len(key) % 3 == 0
        body = base64.encodebytes(key).decode().strip() if len(key) < 57 else "\n".join(re.findall(".{1,64}", base64.b64encode(key).decode()))
        for before, after in (("-----BEGIN PRIVATE KEY-----\n", "\n-----END PRIVATE KEY-----\n"), ("", "\nthen words"), ("", "\r\nword"), ("x" * 45 + "\n", "")):
            found = [s for s in secrets.find_secrets(before + body + after) if s[0] == "key"]
            assert found == [("key", len(before), len(before + body))]
            assert secrets.mask(before + body + after) == before + "[key]" + after
        assert len(secrets.find_secrets(f"{body}\n{body}\n")) == 2


def test_repeated_passages_keep_their_first_occurrence(spark):
    passage = "One fine day came. Then it rained for hours. Nobody went outside at all. "
    rows = [(2, "Start here. " + passage + "End of two."), (1, passage + "End of one."), (3, "Only this. And that."), (4, None), (5, ""), (6, " ".join(f"x{i}" for i in range(70))), (7, " ".join(f"x{i}" for i in range(70)))]
    got = {r.doc_id: r for r in passages.remove_repeats(documents(spark, rows)).collect()}
    assert got[1].text == rows[1][1] and got[2].text == "Start here. End of two." and got[2].n_removed == 3
    assert got[3].text == rows[2][1] and got[4].text is None and got[5].text == "" and got[6].n_removed == 0 and got[7].text == ""
    assert all("".join(passages.sentences(t)) == (t or "") for _, t in rows)


def test_passages_repeat_wherever_they_start(spark):
    draw = random.Random(3)
    words = lambda n: " ".join(f"w{draw.randrange(1000)}" for _ in range(n))
    rows, shared = [], []
    for i in range(100):
        shared.append(words(51))
        rows += [(i, f"{words(i % 40)} {shared[i]} {words(30)}"), (i + 100, f"{words(draw.randrange(40))} {shared[i]} {words(30)}")]
    got = {r.doc_id: r for r in passages.remove_repeats(documents(spark, rows)).collect()}
    texts = dict(rows)
    for i, passage in enumerate(shared):
        assert got[i].text == texts[i] and got[i + 100].n_removed > 0
        before, after = texts[i + 100].split(passage)
        assert got[i + 100].text.startswith(before) and got[i + 100].text.endswith(after)


def labelled(spark, marked):
    draw = random.Random(9)
    words = [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"]
    rows = []
    for i in range(300):
        text = " ".join(draw.choices(words, k=30))
        rows.append((i, marked(text) if i % 3 == 0 else text))
    return documents(spark, [*rows, (900, None), (901, "")])


def test_quality_on_held_out_documents(spark):
    docs = labelled(spark, lambda t: " ".join(w for w in t.split() for _ in range(3)))
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    scored = docs.select("doc_id", quality.quality_score(quality.train_quality(docs, labels), spark).alias("score")).collect()
    held = [r for r in scored if r.doc_id < 300 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held) > 0
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 302
    assert quality.keep_good(docs, labels.limit(0)).count() == 302


def test_toxicity_on_held_out_documents(spark):
    docs = labelled(spark, lambda t: t + " grumbleword" + " nastyword" * (len(t) % 2))
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    graded = toxicity.severity(docs, toxicity.train_severity(docs, labels)).collect()
    held = [r for r in graded if r.doc_id < 300 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held) > 0
    assert len(graded) == 302 and not any(r.toxic for r in graded if r.doc_id >= 900)
    assert not any(r.toxic for r in toxicity.severity(docs, toxicity.train_severity(docs, labels.limit(0))).collect())


def test_clean_text_keeps_its_fragments(spark):
    texts = [
        "The U.S.S.R. museum fell in 1991.", "I visited the U.S.S.R. museum with friends.",
        "Use 10.0.0.1 or 10.0.0.2 with v1.2.3 today.", "We run 10.0.0.1 or 10.0.0.2 with v1.2.3 instead.",
        "Yes. No. Maybe. He left.", "Yes. No. Maybe. She stayed.",
    ]
    got = {r.doc_id: r.text for r in passages.remove_repeats(documents(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts))
    assert passages.sentences("At 1.2.3 it broke! Why?\n\nNo idea") == ["At 1.2.3 it broke! ", "Why?\n\n", "No idea"]


def test_keys_in_json_strings_are_masked():
    # A made-up key: nested fields of the right lengths around arbitrary bytes.
    inner = b"\x02\x01\x00" + b"\x30\x05\x06\x03+ep" + b"\x04\x22\x04\x20" + bytes(range(32))
    body = base64.b64encode(bytes([0x30, len(inner)]) + inner).decode()
    for cut, end in (("\\n", "\\n"), ("\\r\\n", "\\r\\n"), ("\n", "\n")):
        lines = cut.join([body[:48], body[48:]])
        account = f'{{"type": "service", "private_key": "-----BEGIN PRIVATE KEY-----{cut}{lines}{end}-----END PRIVATE KEY-----{end}"}}'
        assert secrets.mask(account) == account.replace(lines, "[key]")


def test_packed_ids_fill_few_sequences(spark, texts):
    packed = packing.pack_corpus(documents(spark, texts), capacity=64).collect()
    lengths = [r.length for r in packed]
    assert all(len(r.ids) == 4 * r.length for r in packed)
    filled = {}
    for r in packed:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
    least = max(-(-sum(lengths) // 64), sum(n > 32 for n in lengths))
    assert least <= len(filled) <= least * 1.05 + 1

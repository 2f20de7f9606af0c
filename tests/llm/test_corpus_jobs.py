"""Every corpus job on small tables made up for the tests, against brute-force versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stormline.llm import byte_bpe, decontamination, exact_dedup, language, pseudonyms, sentence_dedup, simhash, suffix_dedup, toxicity
from stormline.llm.components import connected_components
from stormline.llm.fm_index import FMIndex
from stormline.llm.suffix_order import adjacent_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, digest string, key string, fp long"
LABELS = "doc_id long, quality int, toxic int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) + rng.choice(["", "", "", "."]) for _ in range(n))


def texts():
    """Copies, near copies, shared passages, NULL, empty, blank, non-ASCII, periodic and long texts."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 70)
    odd = [None, "", "", " \n ", "a " * 300, "ÄÖ ß É", "é" * 450, "one", base, base, base.upper(), base + " end", "x" * 5000]
    return odd + [prose(rng, 30) + " " + passage + "\n" + prose(rng, 30) for _ in range(4)] + [prose(rng, 900)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("en", "de", None)[k % 3], "s", None, "x", None, "k", 1) for k, t in enumerate(texts())]
    rows += [rows[8], rows[13], (None, "no id " * 50, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, None, k % 2) for k in range(12)] + [(3, 1, None), (None, 1, 1)], LABELS)


@pytest.fixture(scope="module")
def benchmark(spark):
    shared = texts()[13].split("\n")[0].split(" ")
    items = [(1, " ".join(shared[40:70])), (2, "one"), (3, None), (4, ""), (5, "not anywhere " * 9)]
    return spark.createDataFrame(items, "item_id long, text string")


def test_exact_copies(docs, spark):
    lower = {r["doc_id"]: (r["text"] or "").translate({k: k + 32 for k in range(65, 91)}) for r in docs.collect()}
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lower[r["doc_id"]]].append(r["doc_id"])
    colliding = lambda text: F.xxhash64(F.char_length(text) % 3)
    # the second makes the directory double, the third makes chains of different texts
    for capacity, hash_of in ((exact_dedup.BUCKET_CAPACITY, F.xxhash64), (2, F.xxhash64), (2, colliding)):
        for r in exact_dedup.assign_copies(docs, capacity=capacity, hash_of=hash_of).collect():
            group = groups[lower[r["doc_id"]]]
            keep = max((i for i in group if i is not None), default=None)
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), r["doc_id"] == keep)
            assert r["text_sha256"] == hashlib.sha256(lower[r["doc_id"]].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_simhash_groups(docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r["doc_id"], r["text"]): fingerprint(r["text"]) for r in docs.collect()}
    found = simhash.near_groups(docs).collect()
    assert Counter(r["fingerprint"] for r in found) == Counter(f"{prints[r['doc_id'], r['text']]:016x}" for r in docs.collect())
    for r in found:
        reach = {int(r["fingerprint"], 16)}
        while more := {p for p in prints.values() if any((p ^ q).bit_count() <= 2 for q in reach)} - reach:
            reach |= more
        assert r["component_id"] == min((i for (i, _), p in prints.items() if p in reach and i is not None), default=None)


@pytest.mark.parametrize("paired", [simhash.PAIRED_BUCKET, 1])
def test_all_links_between_fingerprints_are_kept(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)  # 1: every bucket counts as crowded
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for _ in range(4):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))
    root = {r["node"]: r["component"] for r in connected_components(links).collect()}
    for a in signed:
        for b in signed:
            if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert root[a] == root[b]
    assert len({root.get(p, p) for p in signed}) == 30


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 500)
    index = FMIndex(text, 3)
    phrases = rng.integers(1, 4, (200, 5))
    lengths = rng.integers(1, 6, 200)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high):
        there = [k for k in range(len(text) - n + 1) if (text[k : k + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == there


def test_benchmark_passages(docs, benchmark):
    whole = {(r["doc_id"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in decontamination.contamination(docs, benchmark).collect()}
    by_id = {r[0]: r for r in whole}
    assert by_id[7][1:3] == (1, 1) and by_id[7][3] == hashlib.sha256(b"2").hexdigest()
    assert by_id[13][1:3] == (30, 1) and by_id[14][1] > 0 and by_id[0][1] == by_id[17][1] == 0
    blocks = decontamination.contamination(docs.dropDuplicates(["doc_id"]), benchmark, block_bytes=100).collect()
    assert {(r["doc_id"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in blocks} == whole


def test_tokens_equal_the_encoder_for_any_chunks(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    encoding = byte_bpe.Codec(byte_bpe.read_ranks(path)).encoding
    assert isinstance(encoding, tiktoken.Encoding)
    extra = ["we'll they're 12345 ՘\U00010d40 ok", "tab\t\t end   ", "'l" * 90, "don't  stop \n\n now " * 30]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(extra, 100)), "doc_id long, text string"))
    want = {(r["doc_id"], np.array(encoding.encode_ordinary(r["text"] or ""), "<u4").tobytes()) for r in more.collect()}
    for chunk, overlap in ((byte_bpe.CHUNK_CHARS, byte_bpe.OVERLAP_CHARS), (50, 12), (40, 4)):
        encoded = byte_bpe.encode_documents(more, chunk_chars=chunk, overlap=overlap)
        assert {(r["doc_id"], bytes(r["ids"])) for r in encoded.collect()} == want
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_documents(more))
    assert Counter(bytes(r["decoded"]) for r in decoded.collect()) == Counter((r["text"] or "").encode() for r in more.collect())


def test_two_stage_suffix_order():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = np.append(rng.integers(1, rng.integers(2, 5), rng.integers(1, 60)), 0)
        order = suffix_array(text, 100)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = adjacent_prefixes(text, order, 8)
        assert shared.tolist() == [k > 0 and text[order[k - 1] :][:8].tolist() == text[order[k] :][:8].tolist() for k in range(len(order))]


@pytest.mark.parametrize("together", [suffix_dedup.SORTED_PIECES, 0])
def test_repeated_strings(docs, monkeypatch, together):
    monkeypatch.setattr(suffix_dedup, "SORTED_PIECES", together)  # 0: all names count as crowded
    raw = [(r["text"] or "").encode() for r in docs.collect()]
    starts = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    want = Counter()
    for t in raw:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if starts[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        want[bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone)] += 1
    assert Counter((bytes(r["kept"]), r["n_bytes"], r["n_removed"]) for r in suffix_dedup.drop_repeated_bytes(docs).collect()) == want


@pytest.mark.parametrize("most_frequent", [sentence_dedup.MOST_FREQUENT, 4])
def test_removed_places_equal_a_plain_search(docs, monkeypatch, most_frequent):
    """Every span hashed and compared in one loop, over all rows at once."""
    monkeypatch.setattr(sentence_dedup, "MOST_FREQUENT", most_frequent)
    rows = sorted({(r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()})
    first, gone = {}, defaultdict(set)
    for row in rows:
        hashes, lengths, _ = sentence_dedup.hash_spans(row[2])
        for at, (span, length) in enumerate(zip(hashes.tolist(), lengths.tolist())):
            if length and first.setdefault(span, (row, at)) != (row, at):
                gone[row].update(range(at, at + length))
    found = {((r["doc_id"] is not None), r["doc_id"] or 0, r["n_removed"]) for r in sentence_dedup.drop_repeated_spans(docs).collect()}
    assert found == {(*row[:2], len(gone[row])) for row in rows} and any(gone.values())


def test_repeated_sentences_stay_once(spark):
    rng = random.Random(9)
    passage = prose(rng, 60)
    rows = [(k, f"{prose(rng, 40)}.\n{passage}\n{prose(rng, 40)}") for k in range(5)]
    found = sentence_dedup.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    middle = " ".join(passage.split()[10:50])
    assert [middle in r["text"] for r in found] == [True, False, False, False, False]
    assert all(r["text"].startswith(rows[r["doc_id"]][1].split("\n")[0]) for r in found)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pseudonyms_keep_format_and_links():
    key = b"k" * 32
    assert sorted(pseudonyms.permute(v, 97, key, "t") for v in range(97)) == list(range(97))
    text = "card 4111 1111 1111 1111 born 1984-02-29, mail ann.lee@example.com, call +1 (152) 555-0123 from 10.0.0.1; again 4111111111111111"
    fresh, values = pseudonyms.pseudonymise(text, key)
    assert [k for k, _ in values] == ["card", "date", "mail", "phone", "address", "card"]
    cards = [v.replace(" ", "") for k, v in values if k == "card"]
    assert cards[0] == cards[1] != "4111111111111111" and pseudonyms.luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert not any(old in fresh for old in ("1984-02-29", "ann.lee", "555-0123", "10.0.0.1"))
    assert pseudonyms.pseudonymise("on 2023-02-30 at 300.1.1.1", key) == ("on 2023-02-30 at 300.1.1.1", [])


def test_disguised_words_are_restored(spark):
    rng = random.Random(4)
    plain = spark.createDataFrame([(k, "stupid idiot people say the loser is a stupid man and an idiot " * 3) for k in range(20)], "doc_id long, text string")
    restorer = toxicity.Restorer(toxicity.letter_model(plain))
    assert [restorer.restore(w) for w in ("1d10t", "stuuuupid", "l0$er", "5tup1d")] == ["idiot", "stupid", "loser", "stupid"]
    rows = [(k, prose(rng, 60) + (rng.choice([" stupid", " 1diot"]) if k % 3 == 0 else "") + " " + prose(rng, 60)) for k in range(300)]
    scored = toxicity.toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(300)], LABELS))
    held_out = [r for r in scored.collect() if r["held_out"]]
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in held_out) >= 0.9 * len(held_out) > 30


def test_held_out_language(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    lang = {r["doc_id"]: r["lang"] for r in docs.collect()}
    held_out = [r for r in language.identify(docs, language.train_on(docs)).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out) > 0


def test_stages_keep_columns(spark, docs, benchmark, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    ids = {(r["doc_id"], bytes(r["ids"])) for r in byte_bpe.encode_documents(docs).collect()}
    assert len(encoded) == docs.count() and {(r["doc_id"], bytes(r["ids"])) for r in encoded} == ids

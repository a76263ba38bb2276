"""The ready-made corpus jobs and the whole pipeline against plain definitions, over a small folder of made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from aerolith.llm import queries
from aerolith.llm.common import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
INSULTS = ("grobble", "snarf", "vexil")  # made up
SECRET = 'api_key = "made0up0key0x"'  # made up


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["the", "of", "and", "is", *("".join(rng.choices(["ka", "lo", "mi", "ser", "tun"], k=rng.randint(1, 4))) for _ in range(400))]
    made = {}
    for i in range(240):
        text = rng.choices(vocabulary, k=rng.randint(20, 90))
        if i % 6 == 0:
            for _ in range(6):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        made[7 * i] = " ".join(text)
    made[7] = made[700] = made[7 * 161]
    made[14] = f"{made[14]} {SECRET} #& deadbeef01234567deadbeef"
    made[21] = "one line\n\none line\n" + "a b c d e " * 5
    made |= {3: None, 4: "", 5: " \n\t", 6: "Two words", 8: "日本 語 é 🙂"}
    return made


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", ("web", "books", None)[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(toxic(t))) for i, t in texts.items() if i % 7 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def toxic(text: str | None) -> bool:
    return any(w in (text or "") for w in INSULTS)


def by_id(job, spark, folder, texts):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_edited_texts(spark, folder, texts):
    order = sorted(texts)
    got = by_id(queries.text_fingerprints, spark, folder, texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other, r = texts[i] or "", texts[following] or "", got[i]
        half = len(text) // 2
        assert r.n_chars == len(text) and r.edited_sha256 == sha(text[: len(text) - half] + other[:half])
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert got[7].fingerprint == got[700].fingerprint != got[14].fingerprint


def test_quality_counts(spark, folder, texts):
    for i, r in by_id(queries.document_quality, spark, folder, texts).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_secret_counts(spark, folder, texts):
    got = by_id(queries.secrets, spark, folder, texts)
    text = texts[14]
    key, code = text.index("api_key"), text.index("deadbeef")
    assert (got[14].n_assign, got[14].n_access, got[14].n_hex) == (1, 0, 1)
    assert got[14].base_sha256 == sha(f"assign:{key}:{key + len(SECRET) - 1},hex:{code}:{code + 24}")
    assert all(r.base_sha256 == sha("") and r.spans == "" for i, r in got.items() if i != 14)


def test_near_duplicate_groups(spark, folder, texts):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in texts:
            if (marks[i] ^ marks[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(queries.near_duplicates, spark, folder, texts)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{marks[i]:016x}", group[i]) for i in texts}


def test_token_counts(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    for i, r in by_id(queries.document_tokens, spark, folder, texts).items():
        text = texts[i] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), len(model.encode(text)), False)


def test_texts_without_repeats(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    for i, r in by_id(queries.without_repeats, spark, folder, texts).items():
        gone = {j for k in range(len(data[i]) - 199) if seen[data[i][k : k + 200]] > 1 for j in range(k, k + 200)}
        assert (r.n_bytes, r.n_removed) == (len(data[i]), len(gone)) and r.n_spans == sum(j - 1 not in gone for j in gone)
        assert r.kept_sha256 == sha(bytes(b for j, b in enumerate(data[i]) if j not in gone))


def test_held_out_toxicity(spark, folder, texts):
    for i, r in by_id(queries.toxic_documents, spark, folder, texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) == int(toxic(texts[i]))


def test_pipeline(spark, folder, texts):
    """Only clean documents reach the sequences, one of each group of copies, with secrets masked."""
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    copies, blank = {7, 700, 7 * 161}, {3, 4, 5}
    clean = {i for i, t in texts.items() if not toxic(t)} - copies - blank
    assert set(kept) == clean | {min(copies)} | {min(blank)}
    assert "made0up0key0x" not in kept[14] and all(kept[i] == texts[i] for i in kept if i != 14)

    own = Tokenizer.from_buffer(tokenizer_file("byte_bpe_50k.json"))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(kept)
    filled, pieces = Counter(), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        pieces[r.doc_id].append(r)
    assert max(filled.values()) <= 1024
    whole = 0
    for i, found in pieces.items():
        ids = np.array([*own.encode(kept[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        whole += any(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids.tobytes()) for r in found)
    assert whole >= len(pieces) - 3  # the mix cuts one document of each source at most

"""Text operators against plain versions, on small made-up documents with odd rows."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from llm import language_id, near_duplicates, packing, personal_data, quality_rules, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, component_id string, spans int"


def made_up_documents():
    """Invented words: copies, near copies, shared passages, nulls, blanks, repeats and a very long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgßé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(20, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=60))
    texts += [f"{' '.join(rng.choices(words, k=15))}\n{passage}\n{passage[:130]}" for _ in range(5)]
    texts += [None, "", " \n\t ", "one", "One two", "one TWO", "#*$ | <> 12", "a a a a a a a a a a a a", "x" * 300, "x\n\nx\nx\r\ny\n y\ny"]
    texts += [" ".join(rng.choices(words, k=30_000))]
    rng.shuffle(texts)
    return [(i * 7 % 1009, text, f"s{i % 3}" if i % 5 else None, None, i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def word_list(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, size):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word_list(text)]
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    expected = {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    found = near_duplicates.near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected
    assert sum(not kept for *_, kept in expected.values()) > 10


def test_near_duplicates_of_nulls_and_repeated_rows(spark, no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "a b c"), (8, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True)]


def test_a_cluster_in_blocks_gives_the_same_groups(docs, monkeypatch):
    whole = near_duplicates.near_duplicates(docs, 2).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(near_duplicates.near_duplicates(docs, 2).collect()) == sorted(whole)


def test_removed_bytes_equal_a_plain_scan(docs, rows, no_docs):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[doc_id] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    found = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_measurements_equal_plain_counts(docs, rows, no_docs):
    expected = {}
    for doc_id, text, *_ in rows:
        words, seen, repeated = word_list(text), set(), 0
        for line in (text or "").split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        inside = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        expected[doc_id] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside),
        )
    ledger = quality_rules.ledger(docs)
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert found == expected
    assert quality_rules.ledger(no_docs).count() == 0
    passed = ledger.where(quality_rules.passes("base")).count()
    effects = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(ledger, "base").collect()}
    few, repeats = effects["few_words"], effects["repeated_words"]
    assert len(rows) - passed == few[1] + repeats[0] == few[0] + repeats[1]


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.languages_of_documents(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(spark, docs, no_docs):
    labelled = spark.createDataFrame([(f"the {w} of the house", "en") for w in "abc"] + [(f"der {w} und das haus", "de") for w in "abc"], "text string, lang string")
    model = language_id.fit(labelled)
    found = {r.text: r for r in language_id.identify(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect()}
    assert {found[t].lang_pred for t in (None, "", " \n\t ")} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(no_docs, model).count() == 0
    assert language_id.identify(docs, language_id.fit(labelled.limit(0))).count() == docs.count()


def test_copies_of_a_text_leave_the_language_model_as_it_is(spark):
    # Made-up texts; one language consists mostly of copies.
    once = [(f"the {i} house of word{i}", "en") for i in range(30)] + [(f"der {i} und das haus{i}", "de") for i in range(30)]
    plain, copied = (
        language_id.fit(spark.createDataFrame(rows, "text string, lang string"), 40) for rows in (once, once + once[-1:] * 5000)
    )
    assert (plain.weights == copied.weights).all() and plain.weights.any()


@pytest.mark.parametrize("n", [1, 2, 4, 7, 8, 40])
def test_codewords_differ(n):
    codes = language_id.codewords(n)
    assert len({tuple(c) for c in codes}) == n


#: Made-up personal data among look-alikes.
PERSONAL = [
    "write to a.b%c@mail.example.com, x@y or p@@q.r.s@t.u",
    "from 10.0.0.1.2 and 999.1.1.1 and 1.2.3.4.5.6.7.8, v0001.2.3.255",
    "card 4111 1111-1111 1111 or 4111111111111112, 12345678",
    "call +1 (017) 555-7713 or +49 30 1234 or +12 and +1 234567890123456789",
    "😀 é +44 20 7946 0000", None, "", "1" * 5000, "@" * 50, "a." * 3000,
]


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [
        ("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        if 16 <= len(digits(m)) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits(m)[::-1])) % 10 == 0
    ]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_exact_spans_equal_the_plain_patterns(spark, sf0001):
    texts = PERSONAL + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    for text in texts:
        found = personal_data.exact_spans(text or "")
        assert [(personal_data.KINDS[k], a, b) for k, a, b in found] == plain_spans(text or "")


def test_masking_leaves_no_exact_span(spark, no_docs):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    masked = personal_data.mask(docs, personal_data.fit(docs)).collect()
    assert not any(personal_data.exact_spans(r.text or "") for r in masked)
    assert masked[3].text.startswith("call <PHONE> or <PHONE> or +12")
    assert personal_data.find(no_docs, personal_data.fit(no_docs)).count() == 0


def test_packed_pieces_give_the_documents_back(docs, rows, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.pack(docs, ranks).orderBy("doc_id", "piece").collect()
    ids, places = {}, {}
    for p in pieces:
        before = ids.setdefault(p.doc_id, b"")
        assert (len(before), len(p.ids), zlib.crc32(p.ids)) == (4 * p.start, 4 * p.length, p.ids_crc32)
        assert p.piece == 0 or p.length == packing.LENGTH
        ids[p.doc_id] += bytes(p.ids)
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert ids[doc_id] == b"".join(i.to_bytes(4, "little") for i in expected)
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= packing.LENGTH
    assert len(places) <= 1.02 * sum(p.length for p in pieces) / packing.LENGTH + 1
    assert packing.pack(no_docs, ranks).count() == 0


def test_local_search_empties_bins():
    import numpy as np

    sizes = np.array([6, 4, 5, 5, 3, 7, 2, 8])
    loose = np.arange(len(sizes))
    better = packing.improve(sizes, loose, 10)
    assert len(set(better)) == 4 and np.bincount(better, weights=sizes).max() <= 10


def test_digest_of_nothing_removed(docs):
    kept = repeated_passages.without_repeats(docs.where("text = 'one'")).first().kept
    assert hashlib.sha256(kept).hexdigest() == hashlib.sha256(b"one").hexdigest()

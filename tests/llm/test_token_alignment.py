"""Token alignment against a plain comparison of all tokens of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "Plain words, and some more words.",
    "Plain words, and some more words.",
    "two  spaces,\n \n lines \t  tabs   ",
    " leading space",
    "漢字かな交じり文 añb \U0001f600\U0001f468‍\U0001f469 é ﬁ",
    "<s> <|endoftext|> </s> <0x41> it's 12345 'll",
    "a\x00b \x1c c d",
    "holds▁a mark that only pieces use",
    "x",
    " ",
    "\n",
    "",
    None,
    "word " * 3000,
    "long" * 2000,
]


def _spans(tokens):
    spans, at = [], 0
    for i, data in tokens:
        spans.append((i, at, at + len(data)))
        at += len(data)
    return spans


def _expected(texts):
    """The same figures from whole texts, with every token compared with every other one near it."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = token_alignment._byte_of_letter()
    links, rows = [], []
    for text in texts:
        a, b = [], []
        if text:
            encoded = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(data for _, data in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        a, b = _spans(a), _spans(b)
        near = defaultdict(list)
        for j, low, high in b:
            for byte in range(low, high):
                near[byte].append((j, low))
        links.append([(i, j) for i, low, high in a for j, _ in sorted({x for byte in range(low, high) for x in near[byte]}, key=lambda x: x[1])])
        ends = sorted({high for *_, high in a} & {high for *_, high in b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
            for low, high in zip([0, *ends], ends)
        ) if len(a) < 3000 else None
        rows.append((len(a), len(b), len(ends), groups))
    counts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [
        (n_a, n_b, n_groups, len(own), sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own), groups)
        for (n_a, n_b, n_groups, groups), own in zip(rows, links)
    ]


@pytest.mark.parametrize("common", [token_alignment.COMMON, 40, 0])
def test_equals_whole_texts(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int")
    found = sorted(token_alignment.align(docs.repartition(3), *FILES).collect())
    for i, want in enumerate(_expected(TEXTS)):
        got = tuple(found[i])[1:]
        assert got[:6] == want[:6], TEXTS[i]
        assert want[6] is None or got[6] == want[6], TEXTS[i]


def test_a_single_token_is_linked_with_the_whole_other_side():
    assert token_alignment._spanned([7], [1, 2, 3]) == token_alignment._grouped([7], [1, 2, 3], [6], [1, 4, 6])
    assert token_alignment._spanned([1, 2], [7]) == token_alignment._grouped([1, 2], [7], [2, 6], [6])


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, *FILES).count() == 0


def test_digest_of_documents(spark, tmp_path):
    rows = [(1, "Plain words."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert found[1].groups_sha256 == hashlib.sha256(_expected(["Plain words."])[0][6].encode()).hexdigest()
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "")

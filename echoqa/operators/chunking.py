"""Overlapping chunks of documents, by whitespace tokens or by subword tokens."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoqa.functions.text import chunk_starts, chunk_text, tokens

CHUNK_SIZE = 512
CHUNK_OVERLAP = 20


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    keep: list[str] | None = None) -> DataFrame:
    """Split ``docs(doc_id, text, ...)`` into word windows of at most ``size`` tokens.

    Window k starts at token k * (size - overlap); the last start is the
    largest one not above max(n - overlap - 1, 0). A document without tokens
    has no chunk. Output: ``keep`` columns, doc_id, chunk_no, text, n_tokens.
    """
    keep = list(keep or [])
    with_toks = docs.select(*keep, "doc_id", tokens(F.col("text")).alias("_toks"))
    exploded = with_toks.select(
        *keep, "doc_id", "_toks",
        F.explode(chunk_starts(F.size("_toks"), size, overlap)).alias("chunk_no"))
    piece = chunk_text(F.col("_toks"), F.col("chunk_no"), size, overlap)
    return exploded.select(*keep, "doc_id", F.col("chunk_no").cast("int"),
                           F.array_join(piece, " ").alias("text"),
                           F.size(piece).cast("int").alias("n_tokens"))


SENTENCE_END = (".", "!", "?", "\n")
DOCS_AT_ONCE = 64  # an encoded text takes about a hundred times its size


def bpe_chunker(vocab_path: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                lookback: int = 64):
    """A ``mapInPandas`` function cutting text into subword-token windows.

    Windows hold at most ``size`` tokens; a window ends at the last sentence
    end within its final ``lookback`` tokens when there is one, and the next
    window starts ``overlap`` tokens before that end. Text is cut at token
    character offsets, so the chunks are exact substrings of the document.
    """
    if not 0 <= overlap < size:
        raise ValueError("chunking needs 0 <= overlap < size")

    def run(batches):
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(vocab_path)
        for pdf in (batch.iloc[i:i + DOCS_AT_ONCE] for batch in batches for i in range(0, len(batch), DOCS_AT_ONCE)):
            texts = pdf["text"].fillna("").tolist()
            encs = tok.encode_batch(texts, add_special_tokens=False) if texts else []
            rows = {"doc_id": [], "chunk_no": [], "text": [], "n_tokens": []}
            for doc_id, text, enc in zip(pdf["doc_id"], texts, encs):
                offsets = enc.offsets
                n = len(offsets)
                start, k = 0, 0
                while start < n:
                    end = min(start + size, n)
                    if end < n:
                        for j in range(end - 1, max(start, end - lookback) - 1, -1):
                            piece = text[offsets[j][0]:offsets[j][1]]
                            if piece.rstrip().endswith(SENTENCE_END):
                                end = j + 1
                                break
                    rows["doc_id"].append(doc_id)
                    rows["chunk_no"].append(k)
                    rows["text"].append(text[offsets[start][0]:offsets[end - 1][1]])
                    rows["n_tokens"].append(end - start)
                    k += 1
                    if end >= n:
                        break
                    start = max(end - overlap, start + 1)
            yield pd.DataFrame({
                "doc_id": np.asarray(rows["doc_id"], dtype=np.int64),
                "chunk_no": np.asarray(rows["chunk_no"], dtype=np.int32),
                "text": rows["text"],
                "n_tokens": np.asarray(rows["n_tokens"], dtype=np.int32)})

    return run


BPE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_tokens", T.IntegerType()),
])


def chunk_documents_bpe(docs: DataFrame, vocab_path: str, size: int = CHUNK_SIZE,
                        overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Subword-token chunks of ``docs(doc_id, text)`` (see :func:`bpe_chunker`)."""
    return docs.select("doc_id", "text").mapInPandas(
        bpe_chunker(vocab_path, size, overlap), BPE_SCHEMA)

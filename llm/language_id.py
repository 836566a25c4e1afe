"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit adds
up weights of the text's byte n-grams and so predicts that bit. The predicted
bits are compared with all codewords by a loss that counts reliable bits more;
the nearest codeword wins, and a text whose second-nearest is almost as near is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table
from llm.wordhash import slices, text_bytes

#: Labelled texts that the classifiers are fitted on, about this many for each language.
FIT_TEXTS = 2_000
ORDERS, BUCKET_BITS = (2, 3, 4), 15
BUCKETS = len(ORDERS) << BUCKET_BITS
#: A text is ambiguous when the best language's probability leads by less than this.
LEAD = 0.2
UNKNOWN = "und"

#: Everything in ASCII but letters counts as a space.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def _grams(folded: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram at each byte; BUCKETS for runs of spaces and past a text's end."""
    n = len(folded)
    padded = np.r_[folded, np.full(order, 32, dtype=np.uint32)]
    value = padded[:n].copy()
    for j in range(1, order):
        value <<= np.uint32(8)
        value |= padded[j : j + n]
    value *= np.uint32(2654435761)
    value >>= np.uint32(32 - BUCKET_BITS)
    value += np.uint32(ORDERS.index(order) << BUCKET_BITS)
    value[(folded == 32) & (padded[1 : n + 1] == 32)] = BUCKETS
    ends = offsets[1:]
    for j in range(1, order):
        value[(ends - j)[ends - j >= offsets[:-1]]] = BUCKETS
    return value


def _folded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.utf8_lower(column.cast(pa.large_string())))


def _counted(languages: list[str]):
    """Counts of each language's n-grams in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            data, offsets = _folded(batch["text"])
            language = np.array([languages.index(x) for x in batch["lang"].to_pylist()], dtype=np.int64)
            for first, last in slices(offsets):
                own = offsets[first : last + 1] - offsets[first]
                folded = _FOLD[data[offsets[first] : offsets[last]]]
                row = np.repeat(language[first:last], np.diff(own)) * (BUCKETS + 1)
                for order in ORDERS:
                    counts += np.bincount(row + _grams(folded, own, order), minlength=counts.size).reshape(counts.shape)
        lang, gram = np.nonzero(counts[:, :-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(gram.astype(np.int32)), pa.array(counts[lang, gram])],
            ["language", "gram", "n"],
        )

    return run


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of n languages.

    Up to 7 languages have every way to split them in two as a bit. More have
    random bits, 12 for each doubling of their number.
    """
    if n <= 7:
        bits = np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1)][1:], dtype=np.int8).T
        return bits if n > 1 else np.ones((1, 1), dtype=np.int8)
    rng = np.random.default_rng(1995)
    return rng.choice(np.array([1, -1], dtype=np.int8), size=(n, 12 * int(np.ceil(np.log2(n)))))


class LanguageModel:
    """Codewords, n-gram weights of each bit's classifier, and how far each bit is to be relied on."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages))
        # Every order and language counts alike, however much text it has.
        share = (counts + 0.5).reshape(len(languages), len(ORDERS), -1)
        share = (share / share.sum(axis=2, keepdims=True)).reshape(len(languages), -1)
        on, off = (self.codes == 1).astype(float), (self.codes == -1).astype(float)
        yes = on.T @ share / np.maximum(on.sum(0), 1)[:, None]
        no = off.T @ share / np.maximum(off.sum(0), 1)[:, None]
        weights = np.log(np.where(yes > 0, yes, 1)) - np.log(np.where(no > 0, no, 1)) if len(languages) > 1 else yes * 0
        self.weights = np.zeros((BUCKETS + 1, len(weights)), dtype=np.float32, order="F")
        self.weights[:-1] = weights.T
        # What a bit's classifier adds for an average n-gram of the language it tells apart worst.
        margin = np.maximum(((share @ weights.T) * self.codes).min(axis=0), 1e-6)
        self.reliance = margin / margin.sum()

    def margins(self, folded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and bit, the log odds per n-gram times the root of the number of n-grams."""
        total = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        n = np.ones(len(total))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            for order in ORDERS:
                buckets = _grams(folded, offsets, order)
                for bit, weights in enumerate(self.weights.T):
                    total[full, bit] += np.add.reduceat(weights[buckets], offsets[full])
                n[full] += np.add.reduceat((buckets < BUCKETS).astype(np.int32), offsets[full])
        return total / np.sqrt(n)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Each language's probability from the weighted losses of its codeword."""
        loss = np.zeros((len(margins), len(self.languages)))
        for i, code in enumerate(self.codes):
            loss[:, i] = (np.logaddexp(0, -margins * code) * self.reliance).sum(axis=1)
        likely = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return likely / likely.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Fit on rows (text, lang) without nulls: all texts of a language with fewer than ``fit_texts``,
    otherwise a share of about that many, chosen by the text's hash. Equal texts of a language count once."""
    place = F.xxhash64("text")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count_distinct(place).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS)))
    share = F.element_at(
        F.create_map(*(x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, fit_texts / sizes[lang]))))), F.col("lang")
    )
    chosen = labelled.where(F.pmod(place, F.lit(1_000_000)) < share * 1_000_000)
    grams = (
        chosen.select("text", "lang")
        .distinct()
        .mapInArrow(_counted(languages), "language int, gram int, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.zeros((len(languages), BUCKETS))
    counts[grams["language"], grams["gram"]] = grams["n"]
    return LanguageModel(languages, counts)


def _predict(model: LanguageModel, column: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Array, pa.Array]]:
    """(first row, language, score, ambiguous) for one slice of the column after another."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    spoken = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    data, offsets = _folded(column)
    for first, last in slices(offsets):
        own = offsets[first : last + 1]
        chance = model.decode(model.margins(_FOLD[data[own[0] : own[-1]]], own - own[0]))
        ranked = np.sort(chance, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if chance.shape[1] > 1 else 0)
        known = spoken[first:last]
        best = names[np.where(known, chance.argmax(axis=1), len(names) - 1)]
        score = np.where(known, ranked[:, -1], 0.0)
        yield first, pa.array(best, pa.string()), pa.array(score), pa.array(~known | (lead < LEAD))


def _identified(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, *found in _predict(model.value, batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(found[0])), *found], ["doc_id", "lang_pred", "score", "ambiguous"]
                )

    return run


def _relabelled(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("lang")
            for first, lang, _, _ in _predict(model.value, batch["text"]):
                rows = batch.slice(first, len(lang)).set_column(place, batch.schema.field(place), lang)
                yield rows.filter(pc.not_equal(lang, UNKNOWN))

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row.

    Takes doc_id and text; other columns are ignored. A null text, or one
    without a letter, is ``und`` with score 0 and ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _identified(shared), f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"
    )


def relabel(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the language found as ``lang``, without the rows that are ``und``."""
    return docs.mapInArrow(_relabelled(docs.sparkSession.sparkContext.broadcast(model)), docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, which no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from the labels of three quarters of them."""
    docs = table(spark, data_dir, "documents")
    model = fit(docs.where(~is_held_out(F.col("doc_id"))).select("text", "lang").dropna())
    return identify(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous"
    )

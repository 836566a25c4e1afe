"""Quality rules kept as a ledger of failure bits.

Each text is measured once and each rule is evaluated once; a row keeps the
measurements and one bit for each rule it fails. Policies are versioned masks
over those bits, so a new policy, or the effect of leaving a rule out, is bit
arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table
from llm.wordhash import mix, prefix_hash, seen_before, shingles, slices, span_hash, text_bytes, words

#: Name and failing condition; a rule's bit is its place here. Only ever append.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "100 * n_symbols > 10 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("capitals", "100 * n_capitals > 50 * n_letters"),
    ("few_letters", "100 * n_letters < 60 * word_chars"),
)
#: Version to the names of the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-01": tuple(name for name, _ in RULES),
}
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
)
WINDOW = 5


def _is(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


_SYMBOL = _is(b"#*$%&|<>")
_SPACE = _is(b" \t\n\v\f\r")
_CAPITAL = _is(bytes(range(65, 91)))
#: ASCII letters and the first byte of every longer character.
_LETTER = _CAPITAL | _is(bytes(range(97, 123))) | _is(bytes(range(0xC2, 0xF5)))
_FIRST = ~_is(bytes(range(0x80, 0xC0)))


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of the texts data[offsets[i]:offsets[i + 1]]."""
    b, n = data[offsets[0] : offsets[-1]], len(offsets) - 1
    offsets = offsets - offsets[0]
    hashes, starts, _, bounds = words(b, offsets, fold=False)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][offsets])

    # Lines end at \n or with their text; those without a word don't count.
    is_cut = b == 10
    cuts = np.unique(np.r_[np.flatnonzero(is_cut), offsets[1:]])
    line_starts = np.r_[0, cuts[:-1] + (is_cut[cuts[:-1]] if len(b) else 0)]
    line_starts, cuts = np.minimum(line_starts, cuts), cuts
    has_word = np.searchsorted(starts, cuts) > np.searchsorted(starts, line_starts)
    line_starts, cuts = line_starts[has_word], cuts[has_word]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = span_hash(prefix_hash(b), line_starts, cuts) + mix(line_text.astype(np.uint64))
    again, _ = seen_before(lines)

    n_words = np.diff(bounds)
    grams, gram_bounds = shingles(hashes, bounds, WINDOW)
    gram_text = np.repeat(np.arange(n), np.diff(gram_bounds))
    _, often = seen_before(grams + mix(gram_text.astype(np.uint64)))
    first_word = (np.arange(len(grams)) - gram_bounds[gram_text] + bounds[gram_text])[often]
    covered = np.zeros(len(hashes) + WINDOW + 1, dtype=np.int64)
    np.add.at(covered, first_word, 1)
    np.add.at(covered, first_word + WINDOW, -1)
    covered = np.r_[0, np.cumsum(np.cumsum(covered)[: len(hashes)] > 0)]
    return {
        "n_words": n_words,
        "word_chars": count(_FIRST[b] & ~_SPACE[b]),
        "n_symbols": count(_SYMBOL[b]),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.diff(covered[bounds]),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_letters": count(_LETTER[b]),
        "n_capitals": count(_CAPITAL[b]),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for first, last in slices(offsets):
            found = measure(data, offsets[first : last + 1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, last - first), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                ["doc_id", *MEASURES],
            )


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures`` (long, a bit for each failed rule) of every row.

    Takes doc_id and text; other columns are ignored. A null text has no words,
    and so fails the rule on few words. Repeated rows are judged one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(
        _measured, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
    )
    bits = [F.when(F.expr(failing), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, failing) in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes."""
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy])))
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failed_alone"),
        )
    )


def rule_ledger_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the current policy."""
    rows = ledger(table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes("2026-01")).alias("kept"), "failures",
    )

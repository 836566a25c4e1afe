"""Personal data in text, found by weak supervision.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans always count. Looser patterns propose more. For every
proposed span, five labelers vote yes, no or nothing: the exact pattern, the
number's form, a gazetteer, the words before it, and its direct neighbours.
Expectation-maximisation estimates from their agreement over the whole corpus
how reliable each labeler is. The resulting probabilities train a span
classifier, which decides on the proposals.

The corpus is only read in counts of vote patterns, of which there are few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table

KINDS = ("email", "ip", "card", "phone")
LABELERS = 5
SPAN = "array<struct<kind:int,start:int,end:int,exact:boolean>>"

# Exact patterns. Possessive repeats and the look-behind keep long runs of digits linear.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Proposals: addresses spelled out, and numbers in any grouping.
_SPELLED = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{1,63}"
    r"(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{1,63}){1,5}"
)
_NUMBER = re.compile(r"\(?[0-9](?:[ ().\[\]/-]{0,3}[0-9])++")
_WORTH_A_LOOK = r"[0-9@]|[(\[]at[)\]]"

#: Top-level domains that are not country codes, starts of card numbers, and country calling codes.
DOMAINS = {"com", "org", "net", "edu", "gov", "int", "mil", "info", "biz", "name", "io", "dev", "app"}
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "60", "62", "64", "65")
CALLING_CODES = ("0", "1", "31", "32", "33", "34", "39", "41", "43", "44", "49", "52", "54", "55", "61", "81", "86", "91")
#: Words that announce a kind, in English, German, French and Spanish.
CUES = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel", "write to"),
    "ip": ("ip", "host", "server", "address", "adresse", "servidor", "serveur"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta", "payment"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "handy", "anruf", "appel", "llam"),
}


def is_luhn(digits: str) -> bool:
    """Whether the number's check digit is right."""
    own = [int(c) for c in reversed(digits)]
    return sum(own[::2] + [d // 5 + d * 2 % 10 for d in own[1::2]]) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the exact patterns, by kind and start."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        found = _DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if found and start < at:
            out.append((0, start, found.end()))
        # No local part reaches over an @ or into the address before it.
        free = found.end() if found and start < at else at + 1
        at = text.find("@", free)
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and is_luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _proposed(text: str, exact: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the looser patterns that touch no exact one."""
    out = [(0, *m.span()) for m in _SPELLED.finditer(text)]
    for m in _NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        if 8 <= digits <= 19:
            parts = re.findall("[0-9]+", m[0])
            is_ip = len(parts) == 4 and all(map(_is_byte, parts)) and "." in m[0]
            out.append((1 if is_ip else 2 if digits >= 13 else 3, *m.span()))
    taken = sorted((s, e) for _, s, e in exact)
    starts = [s for s, _ in taken]
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else []

    def is_free(start: int, end: int) -> bool:
        before = int(np.searchsorted(starts, end))
        return not before or ends[before - 1] <= start

    return [span for span in out if is_free(*span[1:])]


def votes(text: str, kind: int, start: int, end: int, exact: bool) -> tuple[int, ...]:
    """The labelers' votes on a span: 1 yes, -1 no, 0 none."""
    span = text[start:end]
    digits = "".join(c for c in span if "0" <= c <= "9")
    name = KINDS[kind]
    last = re.split(r"[^A-Za-z]+", span.rstrip("])"))[-1].lower()
    form = {
        "email": bool(last), "ip": span.count(".") == 3, "card": is_luhn(digits), "phone": 9 <= len(digits) <= 12,
    }[name]
    listed = {
        "email": last in DOMAINS or len(last) == 2,
        "ip": not digits.startswith("0"),
        "card": digits.startswith(CARD_STARTS),
        "phone": digits.startswith(CALLING_CODES),
    }[name]
    before = text[max(0, start - 24) : start].lower()
    cue = 1 if any(c in before for c in CUES[name]) else -1 if before.rstrip().endswith(("=", "$", "#", "no.", "version")) else 0
    near = text[max(0, start - 1) : start] + text[end : end + 1]
    apart = -1 if any(c.isalnum() or c in "\"'_/=" for c in near) else 1
    return (1 if exact else -1, 1 if form else -1, 1 if listed else -1, cue, apart)


def _code(kind: int, vote: tuple[int, ...]) -> int:
    for v in vote:
        kind = kind * 3 + v + 1
    return kind


def _decoded(code: int) -> tuple[int, list[int]]:
    vote = []
    for _ in range(LABELERS):
        code, v = divmod(code, 3)
        vote.append(v - 1)
    return code, vote[::-1]


def _candidates(text: str) -> list[tuple[int, int, int, bool, int]]:
    exact = exact_spans(text)
    both = [(*s, True) for s in exact] + [(*s, False) for s in _proposed(text, exact)]
    return [(*s, _code(s[0], votes(text, *s))) for s in both]


def _texts(column: pa.Array) -> Iterator[tuple[int, str]]:
    """Place and text of the rows that may hold anything."""
    look = pc.fill_null(pc.match_substring_regex(column, _WORTH_A_LOOK), False)
    for i in np.flatnonzero(look.to_numpy(zero_copy_only=False)).tolist():
        yield i, column[i].as_py()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[int] = Counter()
    for batch in batches:
        for _, text in _texts(batch["text"]):
            counts.update(c[-1] for c in _candidates(text))
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], ["code", "n"]
    )


def estimate(vote: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks personal data.

    Expectation-maximisation for labelers that err independently, from a start
    at the mean vote. ``n`` is how often each pattern occurs.
    """
    likely = np.clip(0.5 + vote.mean(axis=1) / 2, 0.05, 0.95)
    one_hot = np.stack([vote == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for weight in (likely * n, (1 - likely) * n):
            share = np.einsum("p,plv->lv", weight, one_hot) + 0.5
            share /= share.sum(axis=1, keepdims=True)
            logs.append(np.log((weight.sum() + 1) / (n.sum() + 2)) + np.einsum("plv,lv->p", one_hot, np.log(share)))
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return likely


def _classifier(vote: np.ndarray, n: np.ndarray, likely: np.ndarray, steps: int = 500) -> np.ndarray:
    """Probabilities of a logistic regression on the votes, trained on the estimates."""
    x = np.hstack([vote == 1, vote == -1, np.ones((len(vote), 1))]).astype(float)
    weights, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ (share * (p - likely)) + 1e-4 * weights)
    return 1 / (1 + np.exp(-x @ weights))


def fit(docs: DataFrame) -> set[int]:
    """The vote patterns that mark personal data, learned from all texts of ``docs``."""
    found = docs.select("text").mapInArrow(_counted, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    accepted = set()
    for kind in range(len(KINDS)):
        codes = sorted((r.code, r.n) for r in found if _decoded(r.code)[0] == kind)
        if codes:
            vote, n = np.array([_decoded(c)[1] for c, _ in codes]), np.array([k for _, k in codes], dtype=float)
            chance = _classifier(vote, n, estimate(vote, n))
            accepted |= {c for (c, _), p in zip(codes, chance) if p > 0.5}
    return accepted


def _spans(text: str, accepted: set[int]) -> list[tuple[int, int, int, bool]]:
    return sorted(c[:4] for c in _candidates(text) if c[3] or c[4] in accepted)


def _found(accepted: set[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("kind", "start", "end", "exact")
        kind = pa.list_(pa.struct([(f, pa.int32()) for f in fields[:3]] + [("exact", pa.bool_())]))
        for batch in batches:
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for i, text in _texts(batch["text"]):
                spans[i] = [dict(zip(fields, s)) for s in _spans(text, accepted)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return run


def find(docs: DataFrame, accepted: set[int]) -> DataFrame:
    """doc_id and spans (kind's place in KINDS, start, end, exact) of every row.

    Takes doc_id and text; other columns are ignored. Places count code points
    and the end is exclusive. A null text has no spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_found(accepted), f"doc_id {kind}, spans {SPAN}")


def _masked(accepted: set[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, text in _texts(batch["text"]):
                parts, end = [], 0
                for start, stop, kind in sorted((s, e, k) for k, s, e, _ in _spans(text, accepted)):
                    if start >= end:
                        parts += [text[end:start], f"<{KINDS[kind].upper()}>"]
                    end = max(end, stop)
                texts[i] = "".join([*parts, text[end:]])
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return run


def mask(docs: DataFrame, accepted: set[int]) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by the name of its kind."""
    return docs.mapInArrow(_masked(accepted), docs.schema)


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in all documents."""
    docs = table(spark, data_dir, "documents")
    exact = F.filter("spans", lambda s: s["exact"])
    return find(docs, fit(docs)).select(
        "doc_id",
        *(_count(exact, kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)),
        F.sha2(_listed(exact), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )

"""Personal data in whole texts: fixed rules, and a span classifier learned from votes.

Emails, IP addresses, card and phone numbers follow fixed rules.  Longer tokens
with digits, tokens that start as well-known credentials do, and whatever stands
behind a word like "password:", may be credentials or account numbers; regex, gazetteer and context labelers vote on each.  Expectation-maximisation estimates from all
documents how reliable each labeler is, and the resulting labels train the
classifier that decides which tokens are spans too.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.llm.runtime import settle, ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
OTHER_KINDS = ("account", "secret")     # digits only; letters and digits

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits can only match from its first digit, so no other start is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]")
_REST = re.compile(r"[A-Za-z0-9+/_-]*")
_TOKEN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
_ASSIGNED = re.compile(r"""[:=][ \t]*["']?([^\s"']+)""")
_LONG_TOKEN = 400           # from here on a token rather is data

# Words that announce a credential or an account number.
ANNOUNCING = ("password", "passwd", "pwd", "token", "secret", "key", "login", "pin", "account", "iban", "passport", "ssn")
# Words that announce harmless numbers.
HARMLESS = ("version", "license", "licence", "page", "chapter", "section", "isbn", "figure", "copyright", "year")
# How well-known credentials start.
CREDENTIAL_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "xoxb-", "xoxp-", "AIza")
_CREDENTIAL = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:{'|'.join(CREDENTIAL_STARTS)})[A-Za-z0-9+/_-]{{12,}}")
_LABELERS = 5

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The spans of the fixed rules, by kind and start; ends are exclusive."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append(("email", start, domain.end()))
                done = domain.end()
        at = text.find("@", max(at + 1, done))
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() <= 40 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _is_announced(text: str, start: int) -> bool:
    """Whether the token is assigned to a word such as "password"."""
    name = text[max(0, start - 24):start].rstrip("\"' \t")
    return name[-1:] in (":", "=") and re.split(r"[^a-z]+", name[:-1].rstrip("\"' \t").lower())[-1] in ANNOUNCING


def labeler_votes(text: str, start: int, end: int) -> list[int]:
    """Votes on a token: 1 personal, -1 harmless, 0 no opinion."""
    token, before = text[start:end], text[max(0, start - 24):start].lower()
    words = re.findall(r"[a-z]+", before)
    letters = sum(c.isalpha() for c in token)
    # What a text calls a password may be as short and plain as it likes.
    least = 0 if _is_announced(text, start) else -1
    return [
        1 if 16 <= len(token) < _LONG_TOKEN else least if not 9 <= len(token) < _LONG_TOKEN else 0,
        1 if letters and (letters < len(token) or token.isupper()) and len(set(token)) >= 9 else least if len(set(token)) < 5 else 0,
        1 if any(w in ANNOUNCING for w in words[-2:]) else -1 if any(w in HARMLESS for w in words[-2:]) else 0,
        1 if before.rstrip("\"' ")[-1:] in ("=", ":") else 0,
        1 if token.startswith(CREDENTIAL_STARTS) else 0,
    ]


def other_tokens(text: str, taken: list[Span]) -> list[tuple[str, int, int, int]]:
    """Candidate tokens outside the base spans, each with a number for its kind and votes."""
    found, done = [], 0
    taken = sorted((s, e) for _, s, e in taken)

    def add(start: int, end: int) -> None:
        kind = int(any(c.isalpha() for c in text[start:end]))
        pattern = kind
        for vote in labeler_votes(text, start, end):
            pattern = pattern * 3 + vote + 1
        found.append((OTHER_KINDS[kind], start, end, pattern))

    for m in _ASSIGNED.finditer(text) if ":" in text or "=" in text else ():
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)"))
        if start < end and _is_announced(text, start) and not any(s < end and start < e for s, e in taken):
            add(start, end)
            taken = sorted([*taken, (start, end)])
    for m in _CREDENTIAL.finditer(text) if any(s in text for s in CREDENTIAL_STARTS) else ():
        if not any(s < m.end() and m.start() < e for s, e in taken):
            add(*m.span())
            taken = sorted([*taken, m.span()])
    for m in _DIGITS.finditer(text):
        if m.start() < done:
            continue
        start = m.start()
        while start > done and text[start - 1] in _TOKEN:
            start -= 1
        done = end = _REST.match(text, m.start()).end()
        if end - start >= 8 and not any(s < end and start < e for s, e in taken):
            add(start, end)
    return sorted(found)


def _features(patterns: np.ndarray) -> np.ndarray:
    """Votes per labeler as -1, 0, 1."""
    return np.stack([patterns // 3 ** (_LABELERS - 1 - i) % 3 - 1 for i in range(_LABELERS)], axis=1)


def fit_patterns(patterns: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """The vote patterns that the classifier accepts.

    The label model gives every labeler its own chance of each vote on personal
    and on harmless tokens.  It starts from the majority; its posterior labels
    train a logistic regression on votes and kind, weighted by the counts.
    """
    if not len(patterns):
        return patterns
    votes = _features(patterns)
    posterior = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(turns):
        evidence = np.zeros(len(patterns))
        for weight, sign in ((counts * posterior, 1), (counts * (1 - posterior), -1)):
            evidence += sign * np.log((weight.sum() + 1) / (counts.sum() + 2))
            for i, vote in itertools.product(range(_LABELERS), (-1, 0, 1)):
                cast = votes[:, i] == vote
                evidence += sign * cast * np.log((weight[cast].sum() + 0.5) / (weight.sum() + 1.5))
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    x = np.column_stack([votes == 1, votes == -1, patterns // 3 ** _LABELERS, np.ones(len(patterns))]).astype(float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        w -= np.clip(np.linalg.solve(curve, x.T @ (share * (p - posterior)) + 1e-3 * w), -3, 3)
    return patterns[x @ w >= 0]


def _written(spans) -> str:
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, others = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = base_spans(text)
            base.append(spans)
            others.append(other_tokens(text, spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in BASE_KINDS],
             pa.array(map(_written, base), pa.string()),
             pa.array([[_written([o]) for o in row] for row in others], pa.list_(pa.string())),
             pa.array([[o[3] for o in row] for row in others], pa.list_(pa.int32()))],
            ["row", *[f"n_{k}" for k in BASE_KINDS], "base", "tokens", "patterns"])


def _found(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return settle(docs.select(F.col(id_column).alias("row"), text_column).mapInArrow(
        _find, f"row {docs.schema[id_column].dataType.simpleString()}, "
        + ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base string, tokens array<string>, patterns array<int>"),
        "personal-data")


def _accepted(found: DataFrame) -> list[int]:
    """Fit the label model and the classifier on the votes of all documents."""
    # At most two kinds times three votes for each labeler.
    seen = found.select(F.explode("patterns").alias("p")).groupBy("p").count().collect()
    return fit_patterns(np.array([r["p"] for r in seen], dtype=np.int64),
                        np.array([r["count"] for r in seen], dtype=float)).tolist()


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every text; null counts as empty.

    Returns the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` (the
    spans of the fixed rules) and ``spans`` (all spans), written as
    ``kind:start:end`` in code points, ordered by kind and start, comma-joined.
    """
    ship_package(docs.sparkSession)
    found = _found(docs, id_column, text_column)
    good = F.array(*map(F.lit, _accepted(found))).cast("array<int>")
    kept = F.filter("tokens", lambda t, i: F.array_contains(good, F.get("patterns", i)))
    others = F.array_join(kept, ",")
    return found.select(
        F.col("row").alias(id_column), *[f"n_{k}" for k in BASE_KINDS], "base",
        F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif(others, F.lit(""))).alias("spans"))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


_BASE = -1                  # in place of the votes, for spans of the fixed rules
_SPANS = "array<struct<kind:string,start:int,end:int,votes:int>>"


def masked_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the kind of each personal datum in its place; other columns, nulls and empty texts stay.

    Texts are searched once: they are stored with all candidates, whose votes
    decide which of them are masked.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(_SPANS)
    def candidates(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            spans = base_spans(text)
            rows.append([dict(zip(("kind", "start", "end", "votes"), s))
                         for s in [*((*b, _BASE) for b in spans), *other_tokens(text, spans)]])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), *((c, pa.int32()) for c in ("start", "end", "votes"))])))

    found = settle(docs.select(F.struct("*").alias("doc"), candidates(text_column).alias("spans")), "personal-data")
    votes = F.filter(F.col("spans.votes"), lambda v: v != _BASE)
    accepted = {_BASE, *_accepted(found.select(votes.alias("patterns")))}

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py(), [(s["kind"], s["start"], s["end"]) for s in some.as_py() if s["votes"] in accepted])
                         for t, some in zip(texts, spans)], pa.string())

    text = F.col("doc").getField(text_column)
    return found.select(*[masked(text, "spans").alias(c) if c == text_column else F.col("doc").getField(c).alias(c)
                          for c in docs.columns])

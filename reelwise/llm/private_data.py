"""Personal data and credentials in texts.

Addresses, card numbers and phone numbers follow fixed patterns. Credentials and
names of people don't: which long tokens, assigned values and capitalised words are
such is learned without labels. Labelers vote on each candidate: regular expressions
and the mix of characters judge its form, a gazetteer looks it up in word lists, and a
context labeler reads the word before it. Expectation-maximisation over the votes in the
whole corpus estimates how reliable each labeler is, and a classifier trained on the
resulting probabilities decides about every candidate. Credentials and names have
their own reliabilities and weights.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import texts
from reelwise.settings import new_work_dir

KINDS = ("email", "ip", "card", "phone", "secret", "name")
SECRET, NAME = 4, 5
# Each classifier is fitted on this many different candidates at most, weighted by how often they occur.
TRAINING_CANDIDATES = 20_000
FEATURES = 9

_LOCAL = "".join(map(chr, range(48, 58))) + "".join(map(chr, [*range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+")

# What is assigned to a name; the capital comes before its lookbehind as that is quicker to search.
_VALUE = re.compile(r"[:=](?=\s{0,3}[\"']?([^\s\"',;<>&]{4,64}))")
_PERSON = re.compile(r"[A-ZÀ-ÖØ-Þ](?<![^\W_].)[a-zß-öø-ÿ]++(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++){1,2}(?![^\W_])")

# Forms: well-known keys and digests; names of licenses, firms and places.
_KEY = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk[-_]\w{16,}|(?:[0-9a-f]{2}){8,}")
_NO_PERSON = re.compile(r".* (?:License|Inc|Ltd|University|Street|Avenue|Road|City|County|River|Park|Day)")

# Gazetteer: much-used passwords, values that stand for one, and given names.
_PASSWORDS = frozenset("123456 12345678 123456789 password password1 qwerty qwerty123 letmein hunter2 iloveyou admin123 welcome1 "
                       "monkey dragon sunshine princess football baseball abc123 trustno1 changeme passw0rd".split())
_PLACEHOLDERS = frozenset("null none true false string required optional empty invalid missing expired example your undefined "
                          "reset must should change function".split())
_GIVEN_NAMES = frozenset(
    "Aisha Alexander Alice Amanda Andrea Andrew Anna Anthony Barbara Benjamin Brian Carlos Carol Catherine Charles Charlotte "
    "Christopher Claire Daniel David Deborah Dennis Diana Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Fatima Francis "
    "Frank François Gary George Giovanni Hannah Hans Heather Helen Henry Isabella Ivan Jack Jacob James Jane Jason Jean Jennifer "
    "Jessica Johann John Jonathan Joseph José Joshua Juan Julia Karen Katherine Kenneth Kevin Klaus Larry Laura Linda Lisa Lucas "
    "Luis Margaret Maria Marie Martin Mary Matthew Melissa Michael Michelle Mohammed Nancy Natalie Nicholas Olga Oliver Olivia "
    "Pablo Pamela Patricia Patrick Paul Peter Philip Pierre Rachel Rebecca Richard Robert Ronald Ruth Samuel Sandra Sarah Sofia "
    "Sophie Stephanie Stephen Steven Susan Teresa Thomas Timothy Victoria Vladimir Walter William Wolfgang Yusuf".split())

# Context: words that announce a credential, something public, or a person.
_SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth")
_PUBLIC_NAMES = ("commit", "version", "isbn", "doi", "sha256", "sha1", "md5", "uuid", "build", "id")
_PERSON_WORDS = frozenset("mr mrs ms dr prof name contact author dear regards sincerely signed patient customer employee".split())
_BEFORE = re.compile(r"([A-Za-z0-9_]+)[\s:=.,\"']{1,5}$")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of addresses and numbers, by kind and start; ends are exclusive.

    Matches are the leftmost ones that don't overlap within a kind; those that
    fail a kind's check are dropped.
    """
    found, low = [], 0
    at = text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups())]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _word_before(text: str, start: int) -> str:
    before = _BEFORE.search(text, max(0, start - 24), start)
    return before[1].lower() if before else ""


def _credential(text: str, start: int, end: int) -> tuple[list[int], list[float]]:
    token, name = text[start:end], _word_before(text, start)
    size, digits = len(token), sum(c.isdigit() for c in token)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) / size
    known, mixed, used = bool(_KEY.fullmatch(token)), changes >= 0.15 and size >= 16, token.lower() in _PASSWORDS
    secret, public = name.endswith(_SECRET_NAMES), name in _PUBLIC_NAMES
    # Short values have no form of their own, and the mix of characters adds nothing to a known form.
    votes = [int(known) if size >= 12 else -1, int(mixed) if size >= 12 and not known else -1, 1 if used else -1, 1 if secret else 0 if public else -1]
    return votes, [min(size, 64) / 64, digits / size, changes, sum(c.isupper() for c in token) / size, len(set(token)) / size,
                   float(known), float(used), float(secret), float(public)]


def _person(text: str, start: int, end: int) -> tuple[list[int], list[float]]:
    words, name = text[start:end].split(" "), _word_before(text, start)
    given, announced = words[0] in _GIVEN_NAMES, name in _PERSON_WORDS
    other, repeated = bool(_NO_PERSON.fullmatch(text, start, end)), len(set(words)) < len(words)
    votes = [0 if other or repeated else -1, int(given), int(announced)]
    return votes, [float(given), float(announced), float(other), float(repeated), float(len(words) == 3), *[0.0] * (FEATURES - 5)]


def candidates(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[int], list[float]]]:
    """(kind, start, end, votes, features) of what may be a credential or a name, outside the fixed spans.

    Credentials are long tokens with a letter and a digit, and values of any form after
    a word such as ``password`` unless they only stand for one (``required``); people are two or three capitalised words. A vote is 1
    in favour, 0 against, -1 for no opinion.
    """
    places = {m.span(1) for m in _VALUE.finditer(text)
              if _word_before(text, m.start(1)).endswith(_SECRET_NAMES) and m[1].lower().rstrip(".") not in _PLACEHOLDERS}
    # A token that is part of an assigned value is no candidate of its own.
    inside = sorted(places)
    at = 0
    for m in _TOKEN.finditer(text):
        while at < len(inside) and inside[at][1] <= m.start():
            at += 1
        if (at == len(inside) or inside[at][0] >= m.end()) and not m[0].isdigit() and any(map(str.isdigit, m[0])):
            places.add(m.span())
    found = [(SECRET, *place) for place in sorted(places)] + [(NAME, *m.span()) for m in _PERSON.finditer(text)]
    taken = sorted((start, end) for _, start, end in fixed)
    starts = [start for start, _ in taken]
    # Fixed spans of different kinds may overlap: the furthest end so far decides.
    ends = list(accumulate((end for _, end in taken), max))
    free = [(kind, start, end) for kind, start, end in found
            if not (before := bisect_left(starts, end)) or ends[before - 1] <= start]
    return [(kind, start, end, *(_credential if kind == SECRET else _person)(text, start, end)) for kind, start, end in free]


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a credential for each pattern of votes, by expectation-maximisation.

    Every labeler has its own rates of right and wrong votes for either truth;
    the first guess is the share of votes in favour.
    """
    given = patterns >= 0
    belief = np.clip(np.where(given, patterns, 0).sum(axis=1) / np.maximum(given.sum(axis=1), 1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for truth in (belief * counts, (1 - belief) * counts):
            yes = ((patterns == 1) * truth[:, None]).sum(axis=0) + 1
            no = ((patterns == 0) * truth[:, None]).sum(axis=0) + 1
            rate = yes / (yes + no)
            logs.append(np.log(truth.sum() + 1) + (np.where(patterns == 1, np.log(rate), np.log(1 - rate)) * given).sum(axis=1))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return belief


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the classifiers of credentials and of names, one row each, the intercept last.

    Votes are counted over all texts. Without candidates of a kind, nothing is of that kind.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((kind, tuple(votes), tuple(features)) for x in batch.column(0) if (text := x.as_py())
                           for kind, _, _, votes, features in candidates(text, fixed_spans(text)))
            yield pa.RecordBatch.from_arrays([
                pa.array([key[0] for key in seen], pa.int32()), pa.array([key[1] for key in seen], pa.list_(pa.int32())),
                pa.array([key[2] for key in seen], pa.list_(pa.float64())), pa.array(seen.values(), pa.int64())],
                ["kind", "votes", "features", "n"])

    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'private-data')}/candidates"
    (docs.select("text").mapInArrow(run, "kind int, votes array<int>, features array<double>, n long")
     .groupBy("kind", "votes", "features").agg(F.sum("n").alias("n")).write.parquet(path))
    seen = spark.read.parquet(path)
    return np.array([_fit(seen.filter(F.col("kind") == kind)) for kind in (SECRET, NAME)])


def _fit(seen: DataFrame) -> np.ndarray:
    patterns = seen.groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not patterns:
        return np.array([0.0] * FEATURES + [-20.0])
    belief = reliabilities(np.array([r.votes for r in patterns]), np.array([r.n for r in patterns]))
    believed = F.create_map(*[F.lit(x) for r, p in zip(patterns, belief) for x in (",".join(map(str, r.votes)), float(p))])
    chosen = seen.orderBy(F.xxhash64("features", "votes")).limit(TRAINING_CANDIDATES).select(
        array_to_vector("features").alias("features"), "n", believed[F.concat_ws(",", F.col("votes").cast("array<string>"))].alias("p"))
    # Each candidate counts in favour with its probability and against with the rest.
    rows = chosen.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))).alias("x")).select("features", "x.*")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3).fit(rows.filter("weight > 1e-6"))
    return np.append(fitted.coefficients.toArray(), np.clip(fitted.intercept, -100, 100))


def spans(text: str | None, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data and credentials in a text, by kind and start."""
    found = fixed_spans(text or "")
    return found + [(kind, start, end) for kind, start, end, _, features in candidates(text or "", found)
                    if np.dot(weights[kind - SECRET, :-1], features) + weights[kind - SECRET, -1] >= 0]


def mask(text: str | None, found: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    if not found:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in found):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def without_private_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and, if there is one, ``n_chars`` set anew."""
    place, length = docs.columns.index("text"), docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place).to_pylist()
            new = [mask(text, spans(text, weights)) for text in old]
            columns = batch.columns
            columns[place] = pa.array(new, columns[place].type)
            if length is not None:
                columns[length] = pa.array([n if a is b else len(b) for n, a, b in zip(columns[length].to_pylist(), old, new)],
                                           columns[length].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def find_private_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, spans) of every row; null texts have no spans. ``kind`` is a place in ``KINDS``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans(x.as_py(), weights)] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:int,start:int,end:int>>")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of those found by fixed patterns."""
    docs = texts.read(spark, data_dir, "documents")
    found = find_private_data(docs, train(docs))
    names = F.array(*map(F.lit, KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(some: Column | str) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"), joined("spans").alias("spans"))

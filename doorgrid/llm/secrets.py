"""Secret scan: long random-looking strings, and a random forest that tells secrets from look-alikes.

A scan finds every string that could be a key or token, and every value assigned
to the name of a secret, whatever its length and signs. Many are harmless: host
names, file names, serial numbers, checksums, plain words after a colon. A random forest decides from the
string's length and characters, how much of it dictionary words cover, whether
it is part of a path, and the words next to it. It is trained on labelled
findings; without any, those of the corpus that leave no doubt are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.batches import text_slices, word_spans
from doorgrid.llm.scratch import stored

LEAST_LENGTH = 16
#: The forest is trained on a sample of about this many labelled findings, if there are more.
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 6
#: Plain cases of each kind, made up for training, so that all kinds are always there. Each counts as often as PLAIN_WEIGHT says.
PLAIN_CASES = {
    1.0: [
        ("9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", 'token = "', '"'),
        ("blue7fox", "password = ", " "),
        ("k!tten@9Z", "password: ", " "),
        ("w#lrus&-t$a", 'pwd="', '"'),
        ("84519273", "password: ", " "),
        ("seventallgiraffesdrinktea", "password = ", " "),
        ("quietriverundergreenmoon", 'secret = "', '"'),
    ],
    0.0: [
        ("files.example.com/index2.html", "see ", " for"),
        ("nobody", "the secret: ", " knows"),
        ("required", "password: ", " "),
        ("Patience", "The secret: ", " and"),
        ("it", "password: ", " must"),
    ],
}
PLAIN_WEIGHT = 20

#: Words that name a secret, words that name something harmless, and words that make up names and addresses.
SECRET_WORDS = re.compile(r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|auth|credential|bearer)\W*$")
HARMLESS_WORDS = re.compile(r"(?i)(commit|sha\d*|md5|checksum|digest|uuid|guid|revision|hash|etag|isbn|serial|order|invoice|phone|card)\W*$")
DICTIONARY = re.compile(
    r"(?i)example|sample|test|mail|http|https|www|com|net|org|html|json|index|image|file|page|news|user|name|data|version|license|"
    r"the|and|for|with|this|that|from|your|here|change|replace|insert|dummy|placeholder|lorem|ipsum"
)
ASSIGNS = re.compile(rb"[:=]")
#: What follows the name of a secret: a quoted value, or all up to the next space.
ASSIGNED = re.compile(rb"""[:=]+>?[ \t]*(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?(\S+))""")
FEATURES = ("length", "digits", "capitals", "switches", "entropy", "longest_letters", "dictionary", "path", "secret_word", "harmless_word", "assigned", "quoted")

_CANDIDATE = np.zeros(256, bool)
_CANDIDATE[[*range(48, 58), *range(65, 91), *range(97, 123), *b"_-+/=."]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SMALL = np.zeros(256, bool)
_SMALL[97:123] = True


def describe(found: str, before: str, after: str) -> list[float]:
    """The features of a string that stands between ``before`` and ``after``."""
    n = len(found)
    kinds = ["d" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "." for c in found]
    share = np.unique(list(found), return_counts=True)[1] / n
    name = before.rstrip("\"' :=")
    return [
        float(n),
        kinds.count("d") / n,
        kinds.count("A") / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        float(-(share * np.log2(share)).sum()),
        max((len(x) for x in re.findall("[A-Za-z]+", found)), default=0) / n,
        sum(len(m) for m in DICTIONARY.findall(found)) / n,
        (found.count("/") + found.count(".")) / n + float(before.endswith(("/", "@", "\\")) or after.startswith(("/", "@"))),
        float(bool(SECRET_WORDS.search(name))),
        float(bool(HARMLESS_WORDS.search(name))),
        float(bool(re.search(r"[:=]\s*[\"']?$", before))),
        float(before.endswith(("'", '"')) and after.startswith(("'", '"'))),
    ]


def _assigned(text: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every value that stands after the name of a secret and a colon or equals sign."""
    at = 0
    while sign := ASSIGNS.search(text, at):
        at = sign.end()
        name = text[max(0, sign.start() - 60) : sign.start()].decode("utf-8", "ignore").rstrip("\"' ")
        if not name[-1:].isalnum() or not SECRET_WORDS.search(name):
            continue
        if value := ASSIGNED.match(text, sign.start()):
            a, b = value.span(value.lastindex)
            if value.lastindex == 3:
                b = a + len(value[3].rstrip(b"\"'`,;.)]}>"))
            if a < b:
                yield a, b
                at = b


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, out = batch.column("doc_id"), []
        for at, data, bounds in text_slices(batch.column("text")):
            starts, ends, before = word_spans(data, bounds, ~_CANDIDATE)
            digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
            humps = np.zeros(len(data) + 1, np.int64)
            humps[2:] = np.cumsum(_SMALL[data[:-1]] & _CAPITAL[data[1:]]) if len(data) > 1 else humps[2:]
            odd = (digits[ends] > digits[starts]) | (humps[ends] > humps[np.minimum(starts + 1, ends)])
            chosen = np.flatnonzero((ends - starts >= LEAST_LENGTH) & odd)
            spans: dict[int, list[tuple[int, int]]] = {}
            for k, row in zip(chosen.tolist(), (np.searchsorted(before, chosen, "right") - 1).tolist()):
                spans.setdefault(row, []).append((int(starts[k] - bounds[row]), int(ends[k] - bounds[row])))
            for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                text = data[low:high].tobytes()
                places = spans.get(row, [])
                for a, b in _assigned(text):
                    # A string that begins with the value or lies in it is part of the same finding.
                    b = max([b, *(y for x, y in places if x == a)])
                    places = [*((x, y) for x, y in places if not a <= x < b), (a, b)]
                for a, b in sorted(places):
                    found = text[a:b].decode()
                    around = [text[x:y].decode("utf-8", "ignore") for x, y in ((max(0, a - 60), a), (b, b + 20))]
                    out.append((at + row, a, found, describe(found, *around)))
        if out:
            rows, places, found, features = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(places, pa.int64()), pa.array(found), pa.array(features, pa.list_(pa.float64()))],
                ["doc_id", "start", "found", "features"],
            )


def scan(documents: DataFrame) -> DataFrame:
    """Every string that could be a secret: ``doc_id, start`` (in bytes), ``found, features``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, f"doc_id {kind}, start long, found string, features array<double>")


def certain_labels(findings: DataFrame) -> DataFrame:
    """Labels the findings that leave no doubt: random strings assigned to a secret's name, and names, paths and numbers."""
    f = {name: F.col("features")[k] for k, name in enumerate(FEATURES)}
    named = (f["secret_word"] == 1) & (f["assigned"] == 1)
    secret = named & (f["digits"] > 0.1) & (f["digits"] < 0.9) & (f["dictionary"] < 0.2)
    word = named & (f["quoted"] == 0) & (f["longest_letters"] == 1) & (f["length"] < 12) & (f["capitals"] * f["length"] < 1.5)
    number = (f["digits"] > 0.95) & ~named
    harmless = (f["harmless_word"] == 1) | (f["dictionary"] > 0.3) | number | word | (f["path"] > 0.1) | ((f["digits"] == 0) & (f["secret_word"] == 0))
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def judge_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, found, probability, is_secret`` for every candidate string in ``documents(doc_id, text)``.

    ``labelled(features, label)`` are findings known to be secrets (1) or not
    (0). Null, empty and clean texts give no rows; a string found twice gives
    two. Rows that repeat a document repeat its findings.
    """
    spark = documents.sparkSession
    findings = stored(scan(documents))
    labelled = (certain_labels(findings) if labelled is None else labelled).select("features", F.col("label").cast("double").alias("label"))
    share = min(1.0, TRAINING_ROWS / max(1, labelled.count()))
    plain = [(describe(*case), label) for label, cases in PLAIN_CASES.items() for case in cases] * PLAIN_WEIGHT
    lessons = labelled.sample(share, seed=11).unionByName(spark.createDataFrame(plain, labelled.schema))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11).fit(lessons.select(array_to_vector("features").alias("features"), "label"))
    judged = forest.transform(findings.withColumn("features", array_to_vector("features")))
    chance = vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "found", chance.alias("probability"), (chance >= 0.5).alias("is_secret"))


def _masked(text: str, secrets: list[dict], mark: str) -> str:
    """Masks each secret where it was found, and long ones wherever else they stand."""
    data, done, parts = text.encode(), 0, []
    for a, found in sorted((s["start"], s["found"]) for s in secrets):
        b = a + len(found.encode())
        if a >= done:
            parts += [data[done:a].decode(), mark]
        done = max(done, b)
    text = "".join([*parts, data[done:].decode()])
    for found in sorted({s["found"] for s in secrets if len(s["found"]) >= LEAST_LENGTH}, key=len, reverse=True):
        text = text.replace(found, mark)
    return text


def hide_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with a mark in place of every secret in ``text``; all else stays as it is.

    Ids may be missing or repeated: secrets are hidden in the rows that they were found in.
    """
    columns = documents.columns

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            secrets = batch.column("_secrets").to_pylist()
            texts = [_masked(t, s, mark) if s and t else t for t, s in zip(batch.column(at).to_pylist(), secrets)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(columns)

    key = F.xxhash64("doc_id", "text")
    secrets = judge_secrets(documents.select(key.alias("doc_id"), "text")).where("is_secret").groupBy(F.col("doc_id").alias("_key"))
    secrets = secrets.agg(F.collect_set(F.struct("start", "found")).alias("_secrets"))
    joined = documents.withColumn("_key", key).join(secrets.hint("shuffle_hash"), "_key", "left").select(*columns, "_secrets")
    return joined.mapInArrow(hide, documents.schema)

"""Allow and block rules for web addresses, joined to urls by key ranges.

A host is keyed by its labels in reverse, so a rule's host and all its
subdomains are one interval of keys. Urls are sorted by key and dealt out in
ranges; each rule goes to the ranges its interval touches. One sweep over the
sorted rows then keeps a stack of the rules whose intervals are open: they are
nested, so the stack holds exactly the rules for the current host.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.scratch import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` and ``path``, both empty for a null url or one without ``://``."""
    rest = F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    known = F.coalesce(F.col(url).contains("://"), F.lit(False))
    return df.withColumns({
        "host": F.when(known, F.translate(host, _UPPER, _LOWER)).otherwise(""),
        "path": F.when(known, path).otherwise(""),
    })


def host_key(host: str):
    """``blog.example.net`` becomes ``net.example.blog.``; the last dot keeps ``ex`` from preceding ``example``."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


class _OpenHost:
    """Rules of one host, by path. Looking up a path costs one try for each length of rule path."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, path: str, verdict: str) -> None:
        if len(path) not in self.lengths:
            self.lengths = sorted([*self.lengths, len(path)], reverse=True)
        self.rules[path] = min(verdict, self.rules.get(path, verdict))

    def find(self, path: str) -> tuple[int, int, str, str] | None:
        for n in self.lengths:
            if n <= len(path) and path[:n] in self.rules:
                return len(self.key) + n, len(self.key), path[:n], self.rules[path[:n]]
        return None


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    stack: list[_OpenHost] = []
    seen, part, found = None, None, (None, None)
    for frame in frames:
        out = []
        for this, key, kind, path, verdict in zip(frame["part"], frame["key"], frame["kind"], frame["path"], frame["verdict"]):
            if this != part:
                stack, part, seen = [], this, None
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1].key != key:
                    stack.append(_OpenHost(key))
                stack[-1].add(path, verdict)
                continue
            if (key, path) != seen:
                seen = key, path
                best = max(filter(None, (h.find(path) for h in stack)), default=None)
                # The rule's host is that much of the url's own host, counted from its end.
                found = (None, None) if best is None else (".".join(reversed(key[: best[1] - 1].split("."))) + best[2], best[3])
            out.append(found)
        urls = frame[frame["kind"] == 1]
        if len(urls):
            rule, chosen = zip(*out)
            yield pd.DataFrame({"row": urls["row"], "host": urls["host"], "path": urls["path"], "rule": rule, "verdict": chosen})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the
    url's path starts with the rule's. The longest fitting rule decides; of two
    with equal host and path but different verdicts, ``allow`` wins. A url
    without a fitting rule gets ``default``. Rows with nulls, empty urls and
    repeated rows all come back, one for one. Rules with a null host, path or
    verdict are ignored.
    """
    urls = with_host_and_path(pages.select(F.col("page_id").alias("row"), F.col("url").cast("string").alias("url")))
    urls = urls.withColumn("key", host_key("host"))
    # The row's own id among the sort keys lets one very frequent url fill several ranges.
    urls = stored(urls.repartitionByRange("key", "path", "row").select("row", "host", "path", "key", F.spark_partition_id().alias("part")))
    ranges = urls.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("low", "high").collect()  # one row for each partition
    lows, highs, parts = ([r[c] for r in ranges] for c in ("low", "high", "part"))

    def touched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            first = [bisect_left(highs, k) for k in frame["key"]]
            last = [bisect_right(lows, k + "\U0010ffff") for k in frame["key"]]
            frame["part"] = [parts[a:b] for a, b in zip(first, last)]
            yield frame.explode("part").dropna(subset=["part"])[["part", "key", "path", "verdict"]].astype({"part": "int32"})

    rules = rules.select("host", "path", "verdict").dropna().withColumn("host", F.translate("host", _UPPER, _LOWER))
    spread = rules.select(host_key("host").alias("key"), "path", "verdict").mapInPandas(touched, "part int, key string, path string, verdict string")
    both = urls.withColumn("kind", F.lit(1)).unionByName(spread.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    kind = pages.schema["page_id"].dataType.simpleString()
    swept = both.repartition("part").sortWithinPartitions("part", "key", "kind", "path").mapInPandas(
        _sweep, f"row {kind}, host string, path string, rule string, verdict string"
    )
    return swept.select(F.col("row").alias("page_id"), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

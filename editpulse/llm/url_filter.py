"""Allow and block urls by host and path.

Rules stand in a trie of reversed host labels (``com``, ``example``, ``www``)
that continues with path segments. A lookup walks down once and takes the
deepest rule it passes: the longest host, then the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import ASCII_UPPER

ALLOW, BLOCK = "allow", "block"

# A small policy: (verdict, host, path).
RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """Trie of rules; where two rules name the same place, block wins.

    A path starts and ends with a slash, so it covers whole segments.
    """
    trie: dict = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not (path.startswith("/") and path.endswith("/")):
            raise ValueError(f"not a rule: {verdict} {host}{path}")
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})  # no host label holds a slash
        for segment in path.split("/")[1:-1]:
            node = node.setdefault(segment, {})
        if node.get("/", ("", ""))[1] != BLOCK:
            node["/"] = (host + path, verdict)
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The deepest rule for a url and its verdict, or two nulls."""
    best, node = (None, None), trie
    segments = path.split("/")[1:-1] if path.startswith("/") else None
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        place = node.get("/") if segments is not None else None
        if place is None:
            continue
        found = place.get("/")
        for segment in segments:
            place = place.get(segment)
            if place is None:
                break
            found = place.get("/", found)
        best = found or best
    return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return (F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()),
            F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, default: str = ALLOW) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A rule fits its host and all subdomains where the path starts with the
    rule's. Urls that no rule fits get ``default`` and a null rule. The trie is
    broadcast; its size is that of the rule list, which the caller holds.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [longest_match(trie.value, h, p) for h, p in zip(frame["host"], frame["path"])]
            yield frame.assign(rule=[r for r, _ in found], verdict=[v or default for _, v in found])

    host, path = host_and_path(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select(F.col("page_id").cast("string").alias("page_id"), host.alias("host"), path.alias("path"))
            .mapInPandas(run, "page_id string, host string, path string, rule string, verdict string")
            .withColumn("page_id", F.col("page_id").cast(kind)))

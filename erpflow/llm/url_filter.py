"""URL rules checked with Bloom filter cascades.

A rule is a host followed by the start of a path, such as ``example.net/en/``,
and fits that host and all its subdomains.  Every URL asks for a few keys: the
ends of its host, each with the starts of its path that are as long as a
rule's.  The keys of all URLs of a corpus are the universe of its cascade.

The first Bloom filter of a cascade holds the listed keys.  Some other keys of
the universe pass it by chance; the second filter holds those.  Some listed
keys pass the second one; the third holds them, and so on until none is left.
A key's answer is where it first fails, and it is right for every key of the
universe, in a few bits for each rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.words import mix

BLOCKED_SITES = ("net/", "example.com/de/")
ALLOWED_SITES = ("example.net/en/", "org/fr/")


@dataclass
class BloomFilter:
    bits: np.ndarray
    probes: int
    seed: int

    @classmethod
    def of(cls, keys: np.ndarray, false_share: float, seed: int) -> BloomFilter:
        per_key = max(1.0, -np.log(false_share) / np.log(2) ** 2)
        size = max(64, int(np.ceil(per_key * len(keys))))
        out = cls(np.zeros(size, dtype=bool), max(1, round(per_key * np.log(2))), seed)
        for probe in range(out.probes):
            out.bits[out._places(keys, probe)] = True
        return out

    def _places(self, keys: np.ndarray, probe: int) -> np.ndarray:
        salt = np.uint64((self.seed * 64 + probe + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return mix(keys ^ salt) % np.uint64(len(self.bits))

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for probe in range(self.probes):
            found &= self.bits[self._places(keys, probe)]
        return found


@dataclass
class Cascade:
    """Exact membership of a list, for all keys of one universe."""

    levels: list[BloomFilter]

    def has(self, keys: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(keys), dtype=bool)
        open_ = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            open_ = open_[level.has(keys[open_])]
            listed[open_] = depth % 2 == 0
        return listed

    def extended(self, listed: np.ndarray, others: np.ndarray) -> Cascade:
        """Add levels until every key of both arrays has its right answer.

        ``others`` are the unlisted keys that pass the first level.
        """
        levels = list(self.levels)
        held, passing = listed, others
        while len(passing):
            levels.append(BloomFilter.of(passing, 0.5, len(levels)))
            held, passing = passing, held[levels[-1].has(held)]
        return Cascade(levels)


def key_hashes(keys: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), dtype=np.uint64)


def url_keys(host: str, path: str, path_lengths: Sequence[int]) -> list[str]:
    """The rules that could fit a URL, longest first within each host."""
    ends, at = [host], host.find(".")
    while at >= 0:
        ends.append(host[at + 1 :])
        at = host.find(".", at + 1)
    return [end + path[:n] for end in ends if end for n in path_lengths if n <= len(path)]


def with_host_and_path(pages: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` and ``path``: the host follows the first ``://``, with A-Z in
    lower case; both end before ``?`` and ``#``, and are empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower()),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def _passing_keys(first_levels, path_lengths: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {k for h, p in zip(*(c.to_pylist() for c in batch.columns)) for k in url_keys(h, p, path_lengths)}
            keys = key_hashes(seen)
            for number, level in enumerate(first_levels):
                found = keys[level.has(keys)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number, np.int32)), pa.array(found)], ["list", "key"])

    return run


def build_cascades(urls: DataFrame, lists: Sequence[Sequence[str]]) -> list[Cascade]:
    """One cascade for each list of rules, exact for the keys of all ``urls(host, path)``.

    The first level is sized so that about 0.7 times as many other keys pass
    it as it holds; only those come to the driver.
    """
    lengths = _path_lengths(lists)
    universe = urls.count() * 4 * max(1, len(lengths))
    listed = [np.unique(key_hashes(rules)) for rules in lists]
    first = [BloomFilter.of(own, min(0.5, 0.7 * max(1, len(own)) / max(1, universe)), 0) for own in listed]
    passing = urls.select("host", "path").mapInArrow(_passing_keys(first, lengths), "list int, key long").distinct().toPandas()
    out = []
    for number, own in enumerate(listed):
        others = passing.key[passing.list == number].to_numpy(np.int64).view(np.uint64)
        out.append(Cascade([first[number]]).extended(own, np.setdiff1d(others, own)))
    return out


def _path_lengths(lists: Sequence[Sequence[str]]) -> list[int]:
    return sorted({len(rule) - rule.find("/") for rules in lists for rule in rules}, reverse=True)


def _judged(cascades: list[Cascade], path_lengths: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = [url_keys(h, p, path_lengths) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            keys = key_hashes(k for own in asked for k in own)
            blocked, allowed = (c.has(keys) for c in cascades)
            rules, verdicts, at = [], [], 0
            for own in asked:
                fits = [(len(k), bool(blocked[at + i]), k) for i, k in enumerate(own) if blocked[at + i] or allowed[at + i]]
                at += len(own)
                _, block, rule = max(fits, default=(0, False, None), key=lambda f: f[:2])
                rules.append(rule)
                verdicts.append("block" if block else "allow")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], [*batch.schema.names, "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, *, blocked: Sequence[str], allowed: Sequence[str] = (), id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule that decides each URL, and its verdict.

    Every rule holds a host, then a path that begins with ``/``.  The longest
    fitting rule decides; if it stands in both lists, it blocks.  A URL that no
    rule fits is allowed, with a null ``rule``; so is one that is null or has
    no ``://``.  Repeated rows stay; other columns are ignored.
    """
    urls = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url").drop("url")
    lists = [blocked, allowed]
    judged = urls.mapInArrow(
        _judged(build_cascades(urls, lists), _path_lengths(lists)), f"id {urls.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_urls(pages, blocked=BLOCKED_SITES, allowed=ALLOWED_SITES)

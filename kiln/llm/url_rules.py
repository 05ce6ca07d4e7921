"""Judging URLs by allow and block rules for hosts and paths.

A rule such as ``example.com/en/`` fits its host and all subdomains where the
path starts with its own. Rules are stored as an array of sorted 64-bit digests
beside their text. Every task maps the array into memory, looks up all host
endings and path beginnings of a batch in one binary search, and compares the
stored text, so that equal digests of different rules do no harm.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import map_batches
from kiln.session import output_dir
from kiln.sources.files import share_with_tasks, write_file
from kiln.sources.tables import read_table

LANGUAGE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules in two files: a table of three rows (digest, place of the text, twice
    its length plus 1 for allow) with ascending digests, and the joined texts."""

    def __init__(self, table_file: str, text_file: str):
        self.digests, self.places, self.marks = np.load(table_file, mmap_mode="r")
        self.text = np.memmap(text_file, np.uint8, "r")

    @staticmethod
    def files(rules: Iterable[tuple[str, str]]) -> tuple[bytes, bytes]:
        """Both files for rules (``allow`` or ``block``, host and path). Of equal
        rules the last counts."""
        verdicts = {rule.encode(): verdict == "allow" for verdict, rule in rules}
        ordered = sorted(verdicts, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
        sizes = np.array([len(r) for r in ordered], np.uint64)
        table = np.stack([np.array([xxhash.xxh64_intdigest(r) for r in ordered], np.uint64), np.cumsum(sizes) - sizes,
                          2 * sizes + np.array([verdicts[r] for r in ordered], np.uint64)])
        np.save(out := io.BytesIO(), table)
        return out.getvalue(), b"".join(ordered)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key among the rules, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        at, found = np.searchsorted(self.digests, digests), np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        while len(open_ := open_[at[open_] < len(self.digests)]) and len(open_ := open_[self.digests[at[open_]] == digests[open_]]):
            same = np.array([self.rule(at[i]) == keys[i] for i in open_])
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return found

    def rule(self, i: int) -> bytes:
        place, size = int(self.places[i]), int(self.marks[i]) // 2
        return self.text[place:place + size].tobytes()

    def allows(self, i: int) -> bool:
        return bool(self.marks[i] % np.uint64(2))


def _share(spark: SparkSession, data: bytes) -> str:
    path = output_dir(spark, "url-rules")
    write_file(spark, path, data)
    return share_with_tasks(spark, path)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule and
    verdict. The longest rule that fits decides, the longer host where two are as
    long; ``otherwise`` holds where none fits, and rule is null. ``rules`` are
    pairs of ``allow`` or ``block`` and host with path; the caller has them in
    memory."""
    rules = [(verdict, rule) for verdict, rule in rules]
    lengths = sorted({len(rule.encode()) - rule.encode().index(b"/") for _, rule in rules})
    table, text = (_share(pages.sparkSession, data) for data in RuleIndex.files(rules))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
            host, path = host.encode(), path.encode()
            labels = host.split(b".")
            endings = [b".".join(labels[k:]) for k in range(len(labels))]
            # The longest first; of equally long keys, that with the longer host.
            own = sorted((e + path[:n] for e in endings for n in lengths if n <= len(path)), key=lambda k: (-len(k), -k.index(b"/") if b"/" in k else 0))
            keys += own
            owner += [i] * len(own)
        index = RuleIndex(SparkFiles.get(table), SparkFiles.get(text)) if keys else None
        found = index.find(keys) if keys else np.empty(0, int)
        hits = np.flatnonzero(found >= 0)
        rows, first = np.unique(np.array(owner, int)[hits], return_index=True)
        names, verdicts = [None] * batch.num_rows, [otherwise] * batch.num_rows
        for i, k in zip(rows, found[hits[first]]):
            names[i], verdicts[i] = index.rule(k).decode(), "allow" if index.allows(k) else "block"
        return pa.record_batch({"page_id": batch["page_id"], "host": batch["host"], "path": batch["path"],
                                "rule": pa.array(names, pa.string()), "verdict": pa.array(verdicts, pa.string())})

    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    return map_batches(parts, judge, "page_id long, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the rules for languages and sites."""
    return judge_urls(read_table(spark, folder, "pages"), LANGUAGE_RULES)

"""URL filter: fixed rules first, then a logistic regression on character n-grams of host and path."""

from __future__ import annotations

import csv
import zlib
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Log-odds of a URL with nothing known in it: most URLs are fine.
BIAS = -0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``example.net/en/``) that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fitting.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def grams(host: str, path: str) -> np.ndarray:
    """Buckets of the different 3- to 5-character pieces of host and path."""
    found = set()
    for kind, text in (("h", f"^{host}$"), ("p", f"{path}$")):
        data = (kind + text).encode()
        for n in (3, 4, 5):
            found.update(zlib.crc32(data[:1] + data[i : i + n]) % BUCKETS for i in range(1, len(data) - n + 1))
    return np.fromiter(found, np.int64)


def fit(urls: list[tuple[str, str, int]], epochs: int = 60, penalty: float = 1e-4) -> np.ndarray:
    """Weights for labelled ``(host, path, blocked)`` rows, by gradient descent in their order."""
    inputs = [(grams(h, p), y) for h, p, y in urls]
    weights = np.zeros(BUCKETS)
    for epoch in range(epochs):
        step = 2 / (1 + epoch / 10)
        for index, blocked in inputs:
            error = blocked - probability(index, weights)
            weights[index] += step * (error / np.sqrt(max(len(index), 1)) - penalty * weights[index])
    return weights


def probability(index: np.ndarray, weights: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[index].sum() / np.sqrt(max(len(index), 1)) + BIAS, -30, 30))))


def labelled_urls() -> list[tuple[str, str, int]]:
    """The made-up labelled URLs of ``labelled_urls.csv`` as ``(host, path, blocked)`` rows, in an order that mixes the classes."""
    rows = csv.DictReader(files("regsnap.llm").joinpath("labelled_urls.csv").read_text("utf-8").splitlines())
    parted = [(*r["url"].partition("://")[2].partition("/")[::2], int(r["blocked"])) for r in rows]
    return sorted(((host, "/" + path, y) for host, path, y in parted), key=lambda r: zlib.crc32(r[0].encode()))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    labelled: list[tuple[str, str, int]] | None = None,
    id_col: str = "page_id",
) -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: that of the longest of ``rules``
    that fits, else the regression's, which blocks from a ``score`` of
    ``0.5``.  It is fitted on the small table ``labelled`` (host, path, 1 for blocked), by
    default that of ``labelled_urls``.  Null and malformed URLs have an empty host and
    path and are allowed.  Only the id and ``url`` are read.
    """
    weights = fit(labelled_urls() if labelled is None else labelled)
    host, path = url_parts(F.col("url"))
    parted = pages.select(id_col, host.alias("host"), path.alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            scores = [probability(grams(h, p), weights) if h or p else 0.0 for h, p in urls]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    scored = parted.mapInArrow(run, parted.withColumn("score", F.lit(0.0)).schema)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    by_rule = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules)).select(
        id_col, "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "score"
    )

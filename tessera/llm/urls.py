"""URL filtering by many pattern rules, each indexed by its rarest literal token.

A rule such as ``example.org/es/`` fits the host and its subdomains where the path starts with the
rule's. Its pattern can only match a URL that holds all of its whole tokens, so it is filed under
the one that fewest URLs hold. The tokens of a URL then fetch the few rules worth trying, and only
those run as regular expressions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[0-9A-Za-z]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for URLs under ``site``, a host and the start of a path like ``org/fr/``."""

    verdict: str
    site: str

    def pattern(self) -> str:
        return r"(?:[^/]*\.)?" + re.escape(self.site)

    def tokens(self) -> list[str]:
        """Tokens that every matching URL holds whole; one that ends the rule may go on in the URL."""
        return [m[0] for m in TOKEN.finditer(self.site) if m.end() < len(self.site)]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty if the URL is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def token_counts(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of the given tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                seen.update(tokens.intersection(TOKEN.findall("".join(split_url(url)))))
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["token", "n"])

    counted = pages.select("url").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {row.token: row.n for row in counted.collect()}


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, by their ``url``.

    Of the rules that fit, the longest gives the verdict, the first listed on a tie; where none fits,
    ``rule`` is null and the verdict is ``default``. Null URLs and those without ``://`` have an empty
    host and path. Repeated rows are judged alike. Input columns with the names of added ones are
    replaced. The rule list is sent to every task, so it must fit in memory.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    counts = token_counts(pages, {token for rule in rules for token in rule.tokens()})
    filed: dict[str | None, list[tuple[int, Rule]]] = defaultdict(list)
    for rank, rule in enumerate(sorted(rules, key=lambda r: -len(r.site))):
        rarest = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default=None)
        filed[rarest].append((rank, rule))  # a rule without a whole token is tried on every URL

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {rule: re.compile(rule.pattern()) for found in filed.values() for _, rule in found}
        for batch in batches:
            hosts, paths, sites, verdicts = [], [], [], []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                tokens = {None, *TOKEN.findall(host + path)}
                tried = sorted((pair for token in tokens & filed.keys() for pair in filed[token]), key=lambda pair: pair[0])
                rule = next((rule for _, rule in tried if patterns[rule].match(host + path)), None)
                hosts.append(host)
                paths.append(path)
                sites.append(rule and rule.site)
                verdicts.append(rule.verdict if rule else default)
            made = [pa.array(column, pa.string()) for column in (hosts, paths, sites, verdicts)]
            yield pa.record_batch([*batch.columns, *made], names=[*batch.schema.names, "host", "path", "rule", "verdict"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(judge, f"{fields}, host string, path string, rule string, verdict string")

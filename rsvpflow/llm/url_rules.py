"""Judge URLs by rules kept in a sorted array of 64-bit digests, which Python workers map into memory.

An index holds the number of rules, their xxHash digests in order,
where each rule's string ends, and the strings.  A URL is looked up by the
digests of everything that could fit it, all URLs of a batch in one binary
search; a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import tempfile
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from rsvpflow.llm.texts import map_slices

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows the first ``://``: the host, its A-Z in lower case, and the path up to ``?`` or ``#``."""
    _, found, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0] if found else ""
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def build_index(rules: dict[str, str]) -> bytes:
    """The index of rules, given as verdicts by ``host/path``."""
    keyed = sorted((xxhash.xxh64_intdigest(rule), f"{verdict} {rule}".encode()) for rule, verdict in rules.items())
    keys = np.array([len(keyed), *(k for k, _ in keyed)], dtype="<u8")
    ends = np.cumsum([len(s) for _, s in keyed], dtype="<u8")
    return b"".join([keys.tobytes(), ends.tobytes(), *(s for _, s in keyed)])


class RuleIndex:
    """Lookups in an index, mapped from a nameless file that goes with the process."""

    def __init__(self, index: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(index)
            file.flush()
            data = np.memmap(file, dtype=np.uint8, mode="r")
        n = int(data[:8].view("<u8")[0])
        self.keys, self.ends = data[8:8 + 8 * n].view("<u8"), data[8 + 8 * n:8 + 16 * n].view("<u8")
        self.strings = data[8 + 16 * n:]
        self.path_lengths = sorted({len(self.rule(i)[1].partition("/")[2]) + 1 for i in range(n)})

    def rule(self, i: int) -> tuple[str, str]:
        """Verdict and rule at place i."""
        start = int(self.ends[i - 1]) if i else 0
        verdict, _, rule = bytes(self.strings[start:int(self.ends[i])]).decode().partition(" ")
        return verdict, rule

    def longest_fits(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """For each host and path, the verdict and text of the longest rule that fits."""
        asked, owners = [], []
        for owner, (host, path) in enumerate(urls):
            starts = [0, *(i + 1 for i, c in enumerate(host) if c == ".")]
            fits = [host[s:] + path[:n] for s in starts for n in self.path_lengths if len(path) >= n]
            asked += fits
            owners += [owner] * len(fits)
        found: list[tuple[str, str] | None] = [None] * len(urls)
        digests = np.array([xxhash.xxh64_intdigest(a) for a in asked], dtype="<u8")
        places = np.searchsorted(self.keys, digests)
        for hit in np.flatnonzero(self.keys[np.minimum(places, len(self.keys) - 1)] == digests) if len(self.keys) else ():
            i, best = int(places[hit]), found[owners[hit]]
            while i < len(self.keys) and self.keys[i] == digests[hit]:
                verdict, rule = self.rule(i)
                if rule == asked[hit] and (best is None or len(rule) > len(best[1])):
                    found[owners[hit]] = best = verdict, rule
                i += 1
        return found


@lru_cache(maxsize=4)
def _index(index: bytes) -> RuleIndex:
    return RuleIndex(index)


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = ALLOW, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every URL: id, host, path, rule, verdict.

    A rule ``host/path`` fits its host and all hosts below it where the URL's path starts with the
    rule's; the longest wins.  Without one the rule is null and the verdict the default.  A null URL,
    or one without ``://``, has an empty host and path, which no rule fits.
    """
    index = pages.sparkSession.sparkContext.broadcast(build_index(rules))

    def work(batch):
        parts = [host_and_path(u) for u in batch.column(1).to_pylist()]
        found = _index(index.value).longest_fits(parts)
        return {"id": batch.column(0), "host": [h for h, _ in parts], "path": [p for _, p in parts],
                "rule": [f and f[1] for f in found], "verdict": [f[0] if f else default for f in found]}

    kind = pages.schema[id_col].dataType.simpleString()
    judged = map_slices(pages.select(id_col, url_col),
                        f"id {kind}, host string, path string, rule string, verdict string", work)
    return judged.withColumnRenamed("id", id_col)

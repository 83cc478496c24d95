"""URL filtering with a bit-parallel wildcard automaton.

All patterns are laid out one after another in the bits of a state of several
64-bit words. Reading one character of a URL is a shift, an AND with the mask
of that character and an OR with the states that wait inside a wildcard
(Shift-And with self-loops), so every pattern advances at once. NumPy runs the
step over a whole batch of URLs.

Patterns match a URL's canonical form ``.<host><path>`` with the host in lower
case: ``*`` is any run of characters but ``/``, ``**`` any run at all, ``?``
one character but ``/``. The leading dot lets ``*.example.org/**`` cover
``example.org`` and all its subdomains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.sources.tables import read_table

SLASH, ANY = 1, 2  # what a wildcard run accepts: all but "/", or everything
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for one host (subdomains included) and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Hosts and paths that seldom hold text worth training on.
JUNK_GLOBS = (
    "*.ads.**", "*.ads-**", "*.adserver**", "*-track.**", "*casino**", "*-bets.**", "*.bet.**",
    "*adult**", "*porn**", "*.xxx/**", "*pills**", "*spam**",
    "**/ads/**", "**/banner/**", "**/login**", "**/cart/**", "**/wp-admin/**",
)


def parse_glob(glob: str) -> tuple[list[str | None], list[int]]:
    """A pattern's characters (None for ``?``) and the wildcard before the first and after each."""
    chars: list[str | None] = []
    gaps = [0]
    i = 0
    while i < len(glob):
        if glob[i] == "*":
            wide = glob[i : i + 2] == "**"
            gaps[-1] = max(gaps[-1], ANY if wide else SLASH)
            i += 2 if wide else 1
            continue
        chars.append(None if glob[i] == "?" else glob[i])
        gaps.append(0)
        i += 1
    return chars, gaps


def parse_rule(rule: Rule) -> tuple[list[str | None], list[int]]:
    """The pattern of a host-and-prefix rule; its text is taken literally."""
    chars: list[str | None] = ["."] + list(rule.text)
    return chars, [SLASH] + [0] * (len(chars) - 1) + [ANY]


class WildcardAutomaton:
    """Patterns packed into the bits of a multiword state."""

    def __init__(self, patterns: Sequence[tuple[list[str | None], list[int]]]):
        bits = sum(len(chars) + 1 for chars, _ in patterns)
        self.words = max(1, -(-bits // 64))
        letters = sorted({c for chars, _ in patterns for c in chars if c} | {"/"})
        self.letters = np.array([ord(c) for c in letters], dtype=np.uint32)
        step = np.zeros((len(letters) + 1, self.words), dtype=np.uint64)  # the last row is any other character
        stay = np.zeros_like(step)
        start = np.zeros(self.words, dtype=np.uint64)
        slash = letters.index("/")
        self.ends: list[int] = []
        at = 0
        for chars, gaps in patterns:
            self._set(start, at)
            for k, gap in enumerate(gaps):
                for row in range(len(letters) + 1):
                    if gap == ANY or gap == SLASH and row != slash:
                        self._set(stay[row], at + k)
                    if k and (letters[row] if row < len(letters) else "") == chars[k - 1]:
                        self._set(step[row], at + k)
                    if k and chars[k - 1] is None and row != slash:
                        self._set(step[row], at + k)
            at += len(chars)
            self.ends.append(at)
            at += 1
        self.step, self.stay, self.start = step, stay, start

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << (bit % 64))

    def first_match(self, texts: list[str]) -> np.ndarray:
        """For each text, the index of the first pattern that matches all of it, or -1."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        row = np.searchsorted(self.letters, codes)
        known = row < len(self.letters)
        known[known] = self.letters[row[known]] == codes[known]
        row = np.where(known, row, len(self.letters))
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        active = len(texts)
        for i in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-sizes[:active], -i, side="left"))  # texts longer than i come first
            d = state[:active]
            moved = d << np.uint64(1)
            moved[:, 1:] |= d[:, :-1] >> np.uint64(63)
            c = row[starts[:active] + i]
            state[:active] = (moved & self.step[c]) | (d & self.stay[c])
        found = np.full(len(texts), -1)
        for p in range(len(self.ends) - 1, -1, -1):
            end = self.ends[p]
            found[(state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1) == 1] = p
        result = np.empty_like(found)
        result[order] = found
        return result


def host_of(url: Column) -> Column:
    """The lower-case host after the first ``://``; empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty where ``host_of`` finds no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(host: Column, path: Column, rules: Sequence[Rule] = SITE_RULES, junk: Sequence[str] = JUNK_GLOBS) -> Column:
    """``struct<rule, verdict>`` for each URL.

    The longest rule that fits decides (the earlier one among equals). Without
    a rule, URLs that match a junk glob are blocked and all others allowed.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = WildcardAutomaton([parse_rule(r) for r in ranked] + [parse_glob(g) for g in junk])
    names = np.array([r.text for r in ranked] + [None] * (len(junk) + 1), dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + ["block"] * len(junk) + ["allow"], dtype=object)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def verdict(url: pa.Array) -> pa.Array:
        match = automaton.first_match(url.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(names[match], pa.string()), pa.array(verdicts[match], pa.string())], ["rule", "verdict"]
        )

    return verdict(F.concat(F.lit("."), host, path))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("judged", judge(F.col("host"), F.col("path")))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")

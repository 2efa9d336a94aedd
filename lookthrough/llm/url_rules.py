"""Allow or block URLs using wildcard rules, all evaluated in a single pass.

Each character of each rule is one bit of a Shift-And automaton (Baeza-Yates and Gonnet, 1992),
packed into as many 64-bit words as needed. Each URL character advances all rules at once with a
shift and a few masks, so matching never backtracks, regardless of the number of wildcards.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.batches import ROW_SIZE, with_batch_columns
from lookthrough.llm.columns import ascii_lower, sanitize_text
from lookthrough.llm.hashing import to_code_points

VERDICTS = ("block", "allow")
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
WORD_BITS = 64
MAX_MASK_BYTES = 256 << 20
STATE_WORDS_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for ``host`` and its subdomains, matching paths prefixed by ``path``.

    In both patterns, ``?`` matches one character and ``*`` matches any number. Host wildcards
    never match into the path. A trailing ``$`` requires a full path match, as in ``/*.exe$``.
    """

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in VERDICTS
            or "/" in self.host
            or not self.path.startswith("/")
        ):
            raise ValueError(
                f"{self} needs one of {VERDICTS}, a host, and a path from /"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """Glob pattern for the full canonical URL (a dot followed by the host and path)."""
        path = self.path[:-1] if self.path.endswith("$") else f"{self.path}*"
        return f"*.{self.host.encode().lower().decode()}{path}"


class GlobAutomaton:
    """Shift-And matcher with a start bit per glob and a bit per character other than ``*``.

    A bit is set while the glob matches up to that position. ``*`` lets the preceding bit stay set.
    Wildcards before a glob's first slash do not match a slash.
    """

    def __init__(self, globs: list[str]):
        literals = sorted({"/", *"".join(globs)} - {"*", "?"})
        self._alphabet = np.array([ord(literal) for literal in literals])
        n_bits = sum(1 + len(glob.replace("*", "")) for glob in globs)
        self.words = n_bits // WORD_BITS + 1
        # The last row of each mask covers all characters outside the alphabet.
        shape = (2, len(literals) + 1, self.words)
        if np.prod(shape) * 8 > MAX_MASK_BYTES:
            raise ValueError("too many rules to broadcast; apply them in several parts")
        self._advance, self._stay = np.zeros(shape, np.uint64)
        self._start, self._accept = np.zeros((2, self.words), np.uint64)
        self._glob_at = np.full(self.words * WORD_BITS, -1, np.int32)

        row_by_literal = {literal: row for row, literal in enumerate(literals)}
        all_rows = np.arange(len(literals) + 1)
        bit = -1
        for glob_index, glob in enumerate(globs):
            bit = bit + 1
            wildcard_rows = all_rows[all_rows != row_by_literal["/"]]
            _set_bit(self._start, ..., bit)
            for symbol in glob:
                wildcard_rows = all_rows if symbol == "/" else wildcard_rows
                if symbol == "*":
                    _set_bit(self._stay, wildcard_rows, bit)
                else:
                    bit += 1
                    _set_bit(
                        self._advance,
                        wildcard_rows if symbol == "?" else row_by_literal[symbol],
                        bit,
                    )
            _set_bit(self._accept, ..., bit)
            self._glob_at[bit] = glob_index

    def first_match(self, texts: list[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        code_points, offsets = to_code_points(texts)
        mask_rows = np.searchsorted(self._alphabet, code_points)
        mask_rows[self._alphabet.take(mask_rows, mode="clip") != code_points] = len(
            self._alphabet
        )
        order = np.argsort(np.diff(offsets))
        starts = offsets[order] + 1
        lengths = np.diff(offsets)[order] - 1

        states = np.tile(self._start, (len(texts), 1))
        for position, n_finished in enumerate(
            np.searchsorted(lengths, range(lengths[-1]), "right")
        ):
            state = states[n_finished:]
            row = mask_rows[starts[n_finished:] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (WORD_BITS - 1)
            state[:] = shifted & self._advance[row] | state & self._stay[row]

        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        match_bits = accepted[np.arange(len(texts)), word_index]
        lowest_bit = np.bitwise_count(~match_bits & (match_bits - 1)) % WORD_BITS
        matches = np.where(
            match_bits != 0, self._glob_at[word_index * WORD_BITS + lowest_bit], -1
        )
        return matches[np.argsort(order)]


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict``, without a shuffle.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule takes precedence,
    with ties broken by block before allow, then by name. If no rule matches, ``rule`` is null and
    the verdict is ``default``. URLs are never truncated.
    """
    sorted_rules = sorted(
        set(rules), key=lambda r: (-len(r.name), VERDICTS.index(r.verdict), r.name)
    )
    automaton = GlobAutomaton([rule.glob for rule in sorted_rules])
    outcomes = np.array(
        [*((rule.name, rule.verdict) for rule in sorted_rules), (None, default)], object
    )
    broadcast_rules = pages.sparkSession.sparkContext.broadcast((automaton, outcomes))

    def match_batch(canonical_urls: pa.Array) -> np.ndarray:
        automaton, outcomes = broadcast_rules.value
        return outcomes[automaton.first_match(canonical_urls.to_pylist())].T

    host, path = (
        F.regexp_extract(sanitize_text(url_column), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return with_batch_columns(
        pages.withColumns({"host": ascii_lower(host), "path": path}),
        F.concat(F.lit("."), "host", "path"),
        match_batch,
        "rule string, verdict string",
        size=max(1, ROW_SIZE * STATE_WORDS_PER_SLICE // automaton.words),
    )


def _set_bit(mask: np.ndarray, rows, bit: int) -> None:
    mask[rows, bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)

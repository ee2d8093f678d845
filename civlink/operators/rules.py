"""The rule book: which columns each linkage rule compares, in priority order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

EXACT = "exact"
FUZZY = "fuzzy"
BIRTH_DATE = "birth_date"


@dataclass(frozen=True)
class Rule:
    """One linkage rule.

    Exact rules pair records equal on all key columns (raw text). Guarded exact
    rules only use registry rows whose key value no other registry row shares.
    Fuzzy rules pair records equal on the key columns other than birth_date,
    born within `band_days` days (0: the same instant), and whose names score
    strictly below `max_score`.
    """

    code: str
    priority: int
    kind: str
    key_columns: tuple[str, ...]
    guarded: bool = False
    name_columns: tuple[str, ...] = ()
    band_days: int | None = None
    max_score: float | None = None

    @property
    def is_exact(self) -> bool:
        return self.kind == EXACT

    @property
    def block_columns(self) -> tuple[str, ...]:
        """Fuzzy rules: the columns compared for equality as text."""
        return tuple(c for c in self.key_columns if c != BIRTH_DATE)

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """Every probe column the rule reads."""
        cols = list(self.key_columns) + list(self.name_columns)
        if not self.is_exact:
            cols.append(BIRTH_DATE)
        return tuple(dict.fromkeys(cols))


def load_rules(rules_df: DataFrame) -> tuple[Rule, ...]:
    """Read the rule book table into Rule objects sorted by priority.

    The rule book is a small configuration table (one row per rule) that does
    not grow with the data; it is read once on the driver to shape the plan.
    """
    out = []
    for r in rules_df.collect():
        out.append(
            Rule(
                code=r["rule_code"],
                priority=int(r["priority"]),
                kind=r["kind"],
                key_columns=tuple(r["key_columns"]),
                guarded=bool(r["guarded"]),
                name_columns=tuple(r["name_columns"] or ()),
                band_days=None if r["band_days"] is None else int(r["band_days"]),
                max_score=None if r["max_score"] is None else float(r["max_score"]),
            )
        )
    return tuple(sorted(out, key=lambda x: (x.priority, x.code)))


def exact_rules(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.is_exact)


def fuzzy_rules(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    return tuple(r for r in rules if not r.is_exact)


def select_rules(rules: Iterable[Rule], codes: Sequence[str] | None) -> tuple[Rule, ...]:
    """Keep the rules whose code is listed (all when codes is None), by priority."""
    if codes is None:
        return tuple(rules)
    wanted = set(codes)
    return tuple(r for r in rules if r.code in wanted)


def applicable_rules(rules: Iterable[Rule], available: Iterable[str]) -> tuple[Rule, ...]:
    """Rules whose every needed column is available."""
    have = set(available)
    return tuple(r for r in rules if set(r.needed_columns) <= have)


# The standard rule book: exact rules D01-D14 on raw-text keys (D07, D08, D13
# and D14 guarded against keys shared by several registry rows), then the fuzzy
# rules F01 (same sex and birth instant) and F02 (same sex, births less than 30
# days apart), both accepting name scores below 0.2.
_NAMES = ("given_names", "surnames", "full_name")
STANDARD_RULES = (
    Rule("D01", 1, EXACT, ("national_id", "given_names", "surnames")),
    Rule("D02", 2, EXACT, ("national_id", "full_name")),
    Rule("D03", 3, EXACT, ("national_id", "sex", "birth_date")),
    Rule("D04", 4, EXACT, ("given_names", "surnames", "sex", "birth_date")),
    Rule("D05", 5, EXACT, ("full_name", "sex", "birth_date")),
    Rule("D06", 6, EXACT, ("national_id", "initials", "sex")),
    Rule("D07", 7, EXACT, ("mother_id", "birth_date", "sex"), guarded=True),
    Rule("D08", 8, EXACT, ("father_id", "birth_date", "sex"), guarded=True),
    Rule("D09", 9, EXACT, ("mother_id", "given_names", "surnames")),
    Rule("D10", 10, EXACT, ("mother_id", "full_name")),
    Rule("D11", 11, EXACT, ("father_id", "given_names", "surnames")),
    Rule("D12", 12, EXACT, ("father_id", "full_name")),
    Rule("D13", 13, EXACT, ("mother_id", "initials", "sex"), guarded=True),
    Rule("D14", 14, EXACT, ("father_id", "initials", "sex"), guarded=True),
    Rule("F01", 15, FUZZY, ("sex", "birth_date"), name_columns=_NAMES, band_days=0, max_score=0.2),
    Rule("F02", 16, FUZZY, ("sex",), name_columns=_NAMES, band_days=30, max_score=0.2),
)


def standard_rule(code: str) -> Rule:
    """One rule of the standard rule book by its code."""
    for r in STANDARD_RULES:
        if r.code == code:
            return r
    raise KeyError(code)

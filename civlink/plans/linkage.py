"""End-to-end linkage: prepare, exact cascade, fuzzy cascade, outputs, report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.operators import exact as ex
from civlink.operators import fuzzy as fz
from civlink.operators.prepare import prepare_probe, prepare_registry
from civlink.operators.report import linkage_report
from civlink.operators.rules import Rule, exact_rules, fuzzy_rules
from civlink.operators.setops import prune_registry, unmatched
from civlink.session import materialize, stored

MATCH_COLUMNS = ["batch_id", "line_no", "registry_id", "rule", "score"]

# Exact rules the original program effectively ran, in priority order; the
# father's-id and registry-initials rules never fired there.
AS_WRITTEN_EXACT = ("D01", "D02", "D03", "D04", "D05", "D07", "D09", "D10", "D13")


@dataclass
class LinkResult:
    """Outputs of one linkage run."""

    matches: DataFrame
    unmatched: DataFrame
    report: DataFrame
    exact: DataFrame
    lines: DataFrame
    registry: DataFrame | None


@dataclass
class RegistryIndex:
    """The registry half of every rule's join, built once and reused across many line sets.

    registry: prepared registry rows, None for a stored index; exact_keys: the usable (rule, key,
    registry_id) rows of the exact rules; fuzzy_sides: per group of fuzzy rules,
    the comparable registry rows in their birth buckets.
    """

    registry: DataFrame | None
    exact_keys: DataFrame | None
    fuzzy_sides: dict
    fill_names: bool = True


def index_registry(registry_raw: DataFrame, rules: Sequence[Rule], fill_names: bool = True) -> RegistryIndex:
    """Prepare and materialize the registry side of all rules once."""
    registry = materialize(prepare_registry(registry_raw, fill_names=fill_names))
    ex_rules = exact_rules(rules)
    keys = materialize(ex.registry_keys(registry, ex_rules)) if ex_rules else None
    sides = {}
    for group in fz.groups(fuzzy_rules(rules)):
        block, names, band, top = fz.side_key(group)
        sides[fz.side_key(group)] = materialize(fz.prepare_registry_side(registry, block, names, band, top))
    return RegistryIndex(registry=registry, exact_keys=keys, fuzzy_sides=sides, fill_names=fill_names)


def link_prepared(
    lines: DataFrame,
    registry: DataFrame,
    rules: Sequence[Rule],
    pairs_per_task: int = fz.DEFAULT_PAIRS_PER_TASK,
    index: RegistryIndex | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Exact then fuzzy cascade on prepared tables; returns (matches, exact pairs).

    The exact stage's pairs feed both the output and the choice of lines for the
    fuzzy stage. With `index`, its registry side is reused instead of being rebuilt.
    """
    ex_rules, fz_rules = exact_rules(rules), fuzzy_rules(rules)
    keys = index.exact_keys if index is not None else None
    sides = index.fuzzy_sides if index is not None else None
    if ex_rules:
        exact = stored(ex.exact_cascade(lines, registry, ex_rules, registry_side=keys), "exact-matches")
    else:
        exact = lines.sparkSession.createDataFrame(
            [], "batch_id bigint, line_no bigint, registry_id string, rule string, priority int"
        )
    exact_out = exact.select(*ex.LINE_KEY, "registry_id", "rule", F.lit(None).cast("double").alias("score"))
    if not fz_rules:
        return exact_out, exact
    rest = unmatched(lines, exact)
    fuzzy = fz.fuzzy_cascade(rest, registry, fz_rules, pairs_per_task, registry_sides=sides)
    matches = exact_out.unionByName(fuzzy.select(*MATCH_COLUMNS))
    return matches, exact


def link(
    registry_raw: DataFrame | None,
    probe_raw: DataFrame,
    rules: Sequence[Rule],
    fill_names: bool = True,
    pairs_per_task: int = fz.DEFAULT_PAIRS_PER_TASK,
    index: RegistryIndex | None = None,
) -> LinkResult:
    """Identify every distinct probe line against the registry.

    Lines take all pairs of their first matching exact rule; lines without
    exact pairs take the pairs of their first passing fuzzy rule. Registry rows
    are never used up, so a person can match several lines and a line several
    people. Returns matches (batch_id, line_no, registry_id, rule, score; score
    NULL for exact rules), unmatched lines, and the count report. An `index`
    built from the same registry, rules and fill_names saves rebuilding the
    registry side (registry_raw is then not read).
    """
    if index is not None and index.fill_names != fill_names:
        raise ValueError("the registry index was built with another fill_names")
    registry = index.registry if index is not None else prepare_registry(registry_raw, fill_names=fill_names)
    arrival = tuple(c for c in ("received_at",) if c in probe_raw.columns)
    # Read by every stage, and again for the lines that none of them matched.
    lines = stored(prepare_probe(probe_raw, fill_names=fill_names, extra=arrival), "lines")
    matches, exact = link_prepared(lines, registry, rules, pairs_per_task, index)
    # Matches feed the unmatched lines, the report and any writer: compute once.
    matches = stored(matches, "matches")
    missing = unmatched(lines, matches)
    report = linkage_report(matches, missing, [r.code for r in exact_rules(rules)])
    return LinkResult(matches=matches, unmatched=missing, report=report, exact=exact, lines=lines, registry=registry)


def pruned_registry(registry_raw: DataFrame, matches: DataFrame) -> DataFrame:
    """The registry copy without people whom exactly one line identified."""
    return prune_registry(registry_raw, matches)


def write_linkage(result: LinkResult, out_dir: str, registry_raw: DataFrame | None = None) -> dict[str, str]:
    """Write matches, unmatched lines and the report (and a pruned registry when given).

    Each output is a new headered CSV folder under `out_dir`; the report, a few
    rows, is written as one file. Returns the paths.
    """
    from civlink.sources.csv_files import write_csv

    base = out_dir.rstrip("/")
    paths = {"matches": f"{base}/matches", "unmatched": f"{base}/unmatched", "report": f"{base}/report"}
    write_csv(result.matches, paths["matches"])
    write_csv(result.unmatched, paths["unmatched"])
    write_csv(result.report, paths["report"], single_file=True)
    if registry_raw is not None:
        paths["registry"] = f"{base}/registry"
        write_csv(pruned_registry(registry_raw, result.matches), paths["registry"])
    return paths


def run_linkage(
    spark: SparkSession,
    registry_path: str,
    probe_path: str,
    out_dir: str,
    rules: Sequence[Rule] | None = None,
    prune: bool = False,
    multi_line: bool = False,
) -> LinkResult:
    """Link a probe CSV against a registry CSV and write all outputs under out_dir.

    Both inputs are headered CSV read with every column as a string. The
    probe needs batch_id and line_no columns; they are cast to integers.
    Without `rules` the standard rule book is used. Inputs with line breaks
    inside quoted fields need multi_line, which reads each file in one task.
    """
    from civlink.operators.rules import STANDARD_RULES
    from civlink.sources.tables import read_records

    registry_raw = read_records(spark, registry_path, multi_line=multi_line)
    probe_raw = read_records(spark, probe_path, multi_line=multi_line)
    probe_raw = probe_raw.withColumns({k: F.col(k).cast("long") for k in ex.LINE_KEY})
    result = link(registry_raw, probe_raw, rules or STANDARD_RULES)
    write_linkage(result, out_dir, registry_raw if prune else None)
    return result


def link_partial(
    registry_raw: DataFrame, probe_raw: DataFrame, rules: Sequence[Rule], fields: Sequence[str] | None = None
) -> LinkResult:
    """Link a probe table that carries only some linkage fields.

    Keeps the requested fields (all, when None) that both tables have, and
    runs only the rules whose columns are then available: full_name also
    counts as available when both name parts are, and initials when full_name
    is. Absent probe columns are NULL.
    """
    from civlink.operators.prepare import align_columns
    from civlink.operators.rules import applicable_rules
    from civlink.sources.tables import PROBE_FIELDS

    wanted = list(fields) if fields is not None else list(PROBE_FIELDS)
    aligned = align_columns(probe_raw, registry_raw, [f for f in wanted if f in PROBE_FIELDS])
    have = set(aligned.columns)
    if {"given_names", "surnames"} <= have:
        have.add("full_name")
    if "full_name" in have:
        have.add("initials")
    chosen = applicable_rules(rules, have)
    extra = [c for c in ("received_at",) if c in probe_raw.columns]
    probe = probe_raw.select(
        *ex.LINE_KEY, *extra,
        *[F.col(c) if c in aligned.columns else F.lit(None).cast("string").alias(c) for c in PROBE_FIELDS],
    )
    return link(registry_raw, probe, chosen)

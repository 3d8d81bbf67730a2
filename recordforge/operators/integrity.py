"""Bulk integrity checks: split a batch into accepted rows and named rejects.

A relational database aborts the statement on the first violation. Here a
whole batch is checked at once and every row gets the list of rules it
breaks, so accepted and rejected rows can be written side by side.

Reasons are strings: ``null:<col>``, ``length:<col>``, ``check:<col>``,
``enum:<col>``, ``json:<col>``, ``orphan:<col>``, ``unique:<cols>``,
``type:<col>`` (a value didn't fit the declared type) and ``duplicate_key``
(two or more differing rows share one key). Exact repeated
rows are collapsed first and count once.

Plan shape: one shuffle and one sort on the key collapse copies and spot repeated keys;
each reference check and each uniqueness rule first finds the faulty values from
the columns it needs, then joins them to the rows (Spark picks broadcast or
sort-merge by their stored size).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordforge.functions import canonical_enum, fold_case_accents, is_json_document
from recordforge.schemas import TableSpec, UniqueRule
from recordforge.session import cut_lineage, store_keys
from recordforge.sources import MISFITS

REASONS = "_reasons"


def _reason_list(items: list[Column]) -> Column:
    if not items:
        return F.array().cast("array<string>")
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def row_rule_reasons(spec: TableSpec) -> list[Column]:
    """One nullable reason column per row rule of ``spec``.

    NULL values pass every rule except ``not_null``; lengths are counted in
    Unicode characters with blanks included.
    """
    out: list[Column] = []
    for c in spec.not_null:
        out.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    for c, n in spec.max_length.items():
        out.append(F.when(F.length(c) > n, F.lit(f"length:{c}")))
    for c, pred in spec.checks.items():
        out.append(F.when(~F.coalesce(F.expr(pred), F.lit(True)), F.lit(f"check:{c}")))
    for c, values in spec.enums.items():
        out.append(F.when(F.col(c).isNotNull() & canonical_enum(c, values).isNull(), F.lit(f"enum:{c}")))
    for c in spec.json_columns:
        out.append(F.when(F.col(c).isNotNull() & ~is_json_document(F.col(c)), F.lit(f"json:{c}")))
    return out


@dataclass
class Checked:
    """Distinct rows of a batch with the list of rules each breaks."""

    rows: DataFrame
    spec: TableSpec

    @property
    def key(self) -> str:
        return self.spec.key

    def accepted(self, canonical: bool = True) -> DataFrame:
        """Rows with no reason, enum columns in their listed spelling."""
        ok = self.rows.where(F.size(REASONS) == 0).drop(REASONS, MISFITS)
        if canonical:
            for c, values in self.spec.enums.items():
                ok = ok.withColumn(c, canonical_enum(c, values))
        return ok

    def rejected(self) -> DataFrame:
        """One row per (key, reason)."""
        return (
            self.rows.where(F.size(REASONS) > 0)
            .select(self.key, F.explode(REASONS).alias("reason"))
            .dropDuplicates()
        )

    def quarantine(self) -> DataFrame:
        """Rejected rows whole: table name, key, sorted reasons and the row as JSON."""
        data = [c for c in self.rows.columns if c != REASONS]
        return self.rows.where(F.size(REASONS) > 0).select(
            F.lit(self.spec.name).alias("table_name"),
            F.col(self.key).cast("bigint").alias("row_key"),
            F.array_sort(F.array_distinct(REASONS)).alias("reasons"),
            F.to_json(F.struct(*data)).alias("row_json"),
        )

    def first_reason(self) -> DataFrame:
        """One row per key: the smallest reason in code-point order, NULL when accepted."""
        return self.rows.groupBy(self.key).agg(
            F.min(F.array_min(F.when(F.size(REASONS) > 0, F.col(REASONS)))).alias("reason")
        )

    def require_clean(self) -> "Checked":
        """Raise before anything is written if any row breaks a rule (all-or-nothing loads)."""
        bad = self.rows.where(F.size(REASONS) > 0).select(self.key, REASONS).take(5)
        if bad:
            sample = ", ".join(f"{r[0]}: {sorted(set(r[1]))}" for r in bad)
            raise ValueError(f"{self.spec.name}: rows break rules, e.g. {sample}")
        return self

    def persist(self) -> "Checked":
        return Checked(self.rows.persist(StorageLevel.MEMORY_AND_DISK), self.spec)

    def checkpointed(self) -> "Checked":
        return Checked(cut_lineage(self.rows), self.spec)


def _add_reason(rows: DataFrame, reason: Column) -> DataFrame:
    """Append ``reason`` to the row's reasons when it is not NULL."""
    return rows.withColumn(
        REASONS,
        F.when(reason.isNull(), F.col(REASONS)).otherwise(F.concat(F.col(REASONS), F.array(reason))),
    )


def check_references(
    rows: DataFrame, references: Mapping[str, tuple[DataFrame, str]], source: DataFrame | None = None
) -> DataFrame:
    """Flag ``orphan:<col>`` where a non-NULL reference names no accepted parent.

    ``references`` maps a column to ``(parent_rows, parent_key)``. Only the distinct values of a column meet the
    parent's keys, which are never broadcast: there are as many as the parent has rows. The few values without a
    parent are stored, so that Spark knows their size and can broadcast them instead of moving whole rows.
    ``source`` may name a plainer table with the same values.
    """
    for col, (parent, pkey) in references.items():
        lost = f"_lost_{col}"
        values = (rows if source is None else source).select(col).where(F.col(col).isNotNull()).distinct()
        orphans = store_keys(values.join(parent.select(F.col(pkey).alias(col)).hint("merge"), col, "left_anti"))
        rows = rows.join(orphans.withColumn(lost, F.lit(True)), col, "left")
        rows = _add_reason(rows, F.when(F.col(lost), F.lit(f"orphan:{col}"))).drop(lost)
    return rows


def check_unique(rows: DataFrame, key: str, rule: UniqueRule) -> DataFrame:
    """Among rows with no reason yet, later keys holding an earlier key's value are rejected.

    A value containing NULL never conflicts, and rows that already have a reason
    take no part. The lowest key of each repeated value comes from a partial
    aggregate, so the rows of a common value never meet in one task. Repeated values
    are stored for the same reason as orphans in :func:`check_references`.
    """
    eligible = F.size(REASONS) == 0
    for c in rule.columns:
        eligible = eligible & F.col(c).isNotNull()
    # Plain values are compared where they are; only folded ones need columns of their own.
    folded = {f"_value_{c}": fold_case_accents(c) for c in rule.columns} if rule.fold_case_accents else {}
    values = list(folded) or list(rule.columns)
    valued = rows.withColumns(folded) if folded else rows
    # Keys are distinct among rows without a reason, so two of them are two rows.
    repeated = store_keys(
        valued.where(eligible).groupBy(*values)
        .agg(F.min(key).alias("_lowest"), F.count(key).alias("_keys")).where("_keys > 1").drop("_keys")
    )
    flagged = valued.join(repeated, values, "left")
    later = eligible & (F.col(key) > F.col("_lowest"))
    return _add_reason(flagged, F.when(later, F.lit(rule.reason))).select(*rows.columns)


def collapse_copies(batch: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``batch``, dealt out and sorted by ``key``.

    Copies follow one another once sorted, so no task holds a table of the rows it has seen.
    """
    same = Window.partitionBy(key, *(c for c in batch.columns if c != key)).orderBy(key)
    return batch.repartition(F.col(key)).withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def validate(
    batch: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, tuple[DataFrame, str]] | None = None,
    strict: bool = False,
) -> Checked:
    """Check a batch against ``spec``.

    ``parents`` maps each referencing column to the accepted rows of its
    parent and the parent's key. Order: copies collapse, row rules and
    repeated keys, references, then uniqueness last so an invalid row cannot
    claim a value. Rows of ``typed_rows`` are also rejected for values that didn't
    fit their type. With ``strict`` a single reject raises instead, which is
    how a database aborts the whole statement.
    """
    key = spec.key
    distinct = collapse_copies(batch, key)
    repeated = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    reasons = row_rule_reasons(spec) + [F.when(repeated, F.lit("duplicate_key"))]
    found = _reason_list(reasons)
    if MISFITS in batch.columns:
        # A value that didn't fit was read as NULL, which is no second fault.
        misfits = F.coalesce(F.transform(MISFITS, lambda m: m["column"]), F.array().cast("array<string>"))
        found = F.concat(F.array_except(found, F.transform(misfits, lambda c: F.concat(F.lit("null:"), c))), F.transform(misfits, lambda c: F.concat(F.lit("type:"), c)))
    rows = distinct.withColumn(REASONS, found)
    refs = {c: parents[c] for c in spec.references if parents and c in parents}
    if refs:
        rows = check_references(rows, refs, batch)
    if spec.unique:
        rows = cut_lineage(rows)
    for rule in spec.unique:
        rows = check_unique(rows, key, rule)
    checked = Checked(rows, spec)
    return checked.require_clean() if strict else checked


def _jump(nodes: DataFrame, key: str) -> DataFrame:
    """One doubling step: settle rows whose pointer reaches a settled row, jump the rest."""
    targets = nodes.select(F.col(key).alias("_ptr"), F.col("_good").alias("_t_good"), F.col("_ptr").alias("_t_ptr"))
    stepped = (
        nodes.where(F.col("_good").isNull()).drop("_good")
        .join(targets, "_ptr", "left")
        .select(key, F.when(F.col("_t_good").isNull(), F.col("_t_ptr")).otherwise(F.col("_ptr")).alias("_ptr"),
                F.col("_t_good").alias("_good"))
    )
    return nodes.where(F.col("_good").isNotNull()).unionByName(stepped)


def accept_self_references(
    checked: Checked, ref_col: str, reason: str | None = None, steps_per_round: int = 3
) -> Checked:
    """Reject rows whose chain of self-references leads outside the accepted set.

    The accepted set becomes the largest set of rows with no reason whose
    ``ref_col`` is NULL or names a row of the set (a row may name itself).

    Resolved by pointer doubling: a row whose reference is NULL or itself is
    good, one naming a missing or rejected row is bad, and every other row
    keeps a pointer along its chain. Each round, a row whose pointer reaches a
    resolved row takes its verdict, and every other row jumps its pointer to
    its target's pointer, doubling the distance it looks ahead, so a chain of
    depth d is settled in about log2(d) steps of one join each. Steps run
    ``steps_per_round`` at a time between checkpoints (8 levels of depth per
    round by default). A round that settles nothing leaves only rows whose
    chains end in a cycle of valid rows, which are accepted.
    """
    key = checked.key
    reason = reason or f"orphan:{ref_col}"
    rows = checked.rows
    valid = rows.where(F.size(REASONS) == 0).select(key, ref_col)
    exists = valid.select(F.col(key).alias(ref_col), F.lit(True).alias("_exists"))
    ref = F.col(ref_col)
    nodes = valid.join(exists, ref_col, "left").select(
        key,
        ref.alias("_ptr"),
        F.when(ref.isNull() | (ref == F.col(key)), F.lit(True))
        .when(F.col("_exists").isNull(), F.lit(False))
        .alias("_good"),
    )
    nodes = cut_lineage(nodes)
    open_count = nodes.where(F.col("_good").isNull()).count()
    while open_count:
        for _ in range(steps_per_round):
            nodes = _jump(nodes, key)
        nodes = cut_lineage(nodes)
        still = nodes.where(F.col("_good").isNull()).count()
        if still == open_count:
            break
        open_count = still
    bad = nodes.where(F.col("_good") == F.lit(False)).select(key, F.lit(True).alias("_bad"))
    marked = rows.join(bad, key, "left")
    marked = _add_reason(marked, F.when(F.col("_bad"), F.lit(reason))).drop("_bad")
    return Checked(marked, checked.spec)

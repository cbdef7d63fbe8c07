"""Set-based integrity checks and validated loading.

Each declared rule of a table (column length and numeric limits, NOT NULL,
CHECK, primary and foreign keys, functional dependencies) is evaluated over
the whole table in one pass and returns the offending rows or their counts,
instead of probing row by row. Per table, all column and check rules share
one scan and one aggregate; key rules are pre-aggregated on the key before
any join so a hot key costs one partial-aggregate row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import SIGNED_INT, trim_ws
from tessera.session import cut_lineage


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``cols`` of the child refer to ``parent_cols`` of ``parent``."""
    name: str
    cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    on_delete: str = "no action"   # 'cascade', 'set null' or 'no action'


@dataclass(frozen=True)
class TableSpec:
    """Declared rules of one table."""
    name: str
    key: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    numeric_text: dict[str, tuple[int, int]] = field(default_factory=dict)
    not_null: dict[str, str] = field(default_factory=dict)      # rule name -> column
    checks: dict[str, str] = field(default_factory=dict)        # rule name -> SQL predicate
    refs: tuple[Reference, ...] = ()
    order: str | None = None   # load-order column; not a checked column


def numeric_text_value(c: str, precision: int, scale: int) -> Column:
    """Trimmed text read as a number; NULL when it is not an integer."""
    t = trim_ws(c)
    return F.when(t.rlike(SIGNED_INT), t.try_cast(f"decimal({precision},{scale})"))


def _problem_flags(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, problem, TRUE when the row has it) for every column rule."""
    flags = []
    for c, n in spec.lengths.items():
        flags.append((c, "too_long", F.length(c) > n))
    for c, (p, s) in spec.decimals.items():
        flags.append((c, "out_of_range",
                      F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull()))
    for c, (p, s) in spec.numeric_text.items():
        t = trim_ws(c)
        digits = F.length(F.regexp_replace(t, "^-", ""))
        flags.append((c, "not_number", F.col(c).isNotNull() & ~t.rlike(SIGNED_INT)))
        flags.append((c, "out_of_range", t.rlike(SIGNED_INT) & (digits > p - s)))
    return flags


def _counts_long(df: DataFrame, labelled: list[tuple[list[str], Column]],
                 names: list[str], value: str) -> DataFrame:
    """One aggregate of ``count_if`` over all rules, turned into long rows."""
    aggs = [F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(labelled)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, labels)],
                              F.col(f"_r{i}").alias(value))
                     for i, (labels, _) in enumerate(labelled)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values breaking declared lengths and numeric types, counted per
    (table_name, column_name, problem); only problems that occur."""
    flags = _problem_flags(spec)
    if not flags:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, problem string, rows bigint")
    out = _counts_long(df, [([spec.name, c, p], cond) for c, p, cond in flags],
                       ["table_name", "column_name", "problem"], "rows")
    return out.where(F.col("rows") > 0)


def not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows lacking any of the required values."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_condition(spec: TableSpec, rule: str) -> Column:
    """TRUE only when the rule is FALSE: NULL or unknown passes."""
    return ~F.coalesce(F.expr(spec.checks[rule]), F.lit(True))


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of every CHECK rule (zero included), one aggregate."""
    if not spec.checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, rule_name string, violations bigint")
    return _counts_long(df, [([spec.name, r], check_condition(spec, r)) for r in spec.checks],
                        ["table_name", "rule_name"], "violations")


def _key_complete(cols: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by several rows or with a NULL part, with row counts."""
    key = list(spec.key)
    counted = df.groupBy(*key).count()
    bad = counted.where((F.col("count") > 1) | ~_key_complete(key))
    return bad.select(
        F.lit(spec.name).alias("table_name"),
        F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"),
        F.col("count").alias("rows"))


def orphans(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Distinct complete referencing values with no parent, and their rows.

    The child is first reduced to one row per referencing value (partial
    aggregation), so the anti-join shuffles distinct keys only.
    """
    cols = list(ref.cols)
    keys = (child.where(_key_complete(cols)).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows")))
    par = parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, cols)])
    return keys.join(par, cols, "left_anti")


def foreign_key_violations(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """One row: the reference name, orphan rows and distinct orphan values."""
    o = orphans(child, parent, ref)
    return o.agg(F.lit(ref.name).alias("fk_name"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                 F.count(F.lit(1)).alias("orphan_keys"))


# ---------------------------------------------------------------- loading

def row_reasons(df: DataFrame, spec: TableSpec) -> Column:
    """The first rule a row breaks (column limits, checks, NOT NULL, NULL key),
    or NULL when it passes them all."""
    reasons = [F.when(cond, F.lit(f"{p}:{c}")) for c, p, cond in _problem_flags(spec)]
    reasons += [F.when(check_condition(spec, r), F.lit(f"check:{r}")) for r in spec.checks]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"not_null:{r}")) for r, c in spec.not_null.items()]
    reasons.append(F.when(~_key_complete(spec.key), F.lit("null_key")))
    return F.coalesce(*reasons) if reasons else F.lit(None).cast("string")


def reference_reason(df: DataFrame, ref: Reference, parent: DataFrame) -> DataFrame:
    """Adds ``_ref_<name>``: TRUE when a complete reference has no parent."""
    cols = list(ref.cols)
    flag = f"_ref_{ref.name}"
    par = (parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, cols)])
           .distinct().withColumn("_has_parent", F.lit(True)))
    joined = df.join(par, cols, "left")
    return joined.withColumn(flag, _key_complete(cols) & F.col("_has_parent").isNull()) \
                 .drop("_has_parent")


def validate_table(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                   collapse_copies: bool) -> DataFrame:
    """Adds ``reason`` (NULL for accepted rows) to every input row.

    Row rules come first, then references against the accepted parent rows,
    then repeated keys: with ``collapse_copies`` identical repeats collapse
    to one accepted row and a key whose rows differ, valid or not, is rejected
    entirely; otherwise the valid row with the lowest load order wins.
    """
    out = df.withColumn("reason", row_reasons(df, spec))
    for ref in spec.refs:
        out = reference_reason(out, ref, parents[ref.parent])
        out = out.withColumn("reason", F.coalesce(
            "reason", F.when(F.col(f"_ref_{ref.name}"), F.lit(f"foreign_key:{ref.name}"))))
        out = out.drop(f"_ref_{ref.name}")
    key = list(spec.key)
    valid = F.col("reason").isNull()
    data_cols = [c for c in df.columns]
    if collapse_copies:
        whole = F.struct(*[F.col(c) for c in data_cols])
        w = Window.partitionBy(*key)
        same = F.min(whole).over(w) == F.max(whole).over(w)
        copy_no = F.row_number().over(Window.partitionBy(*key, valid).orderBy(*data_cols))
        out = out.withColumn("reason", F.coalesce(
            "reason",
            F.when(~same, F.lit("conflicting_key")),
            F.when(copy_no > 1, F.lit("repeated_copy"))))
    else:
        # the first valid row of each key in load order wins: a per-key
        # minimum (reduced map-side) joined back to the rows
        order = spec.order or key[0]
        firsts = out.where(valid).groupBy(*key).agg(F.min(order).alias("_first"))
        out = out.join(firsts, key, "left").withColumn("reason", F.coalesce(
            "reason", F.when(F.col(order) != F.col("_first"), F.lit("repeated_key")))) \
            .drop("_first")
    return out


def accepted_rows(validated: DataFrame, spec: TableSpec, types: dict[str, str]) -> DataFrame:
    """Accepted rows, with columns converted to their declared types."""
    acc = validated.where(F.col("reason").isNull()).drop("reason")
    for c, t in types.items():
        if c in spec.numeric_text:
            p, s = spec.numeric_text[c]
            acc = acc.withColumn(c, numeric_text_value(c, p, s).cast(t))
        else:
            acc = acc.withColumn(c, F.col(c).cast(t))
    return acc


# ------------------------------------------------------------- deletions

def delete_set_null(child: DataFrame, cols: Sequence[str], deleted_keys: DataFrame,
                    flag: str = "_set_null") -> DataFrame:
    """Sets the referring columns to NULL where they match a deleted key,
    and flags the changed rows."""
    cols = list(cols)
    keys = deleted_keys.select(*cols).distinct().withColumn(flag, F.lit(True))
    joined = child.join(keys, cols, "left")
    hit = F.coalesce(F.col(flag), F.lit(False))
    out = joined
    for c in cols:
        out = out.withColumn(c, F.when(hit, F.lit(None).cast(child.schema[c].dataType))
                             .otherwise(F.col(c)))
    return out.withColumn(flag, hit).select(*child.columns, flag)


def delete_cascade(child: DataFrame, cols: Sequence[str], deleted_parents: DataFrame,
                   parent_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(remaining, removed) child rows under an ON DELETE CASCADE key.

    Rows with a NULL key part never match a deleted parent and stay.
    """
    par = deleted_parents.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
    removed = child.join(par, list(cols), "left_semi")
    remaining = child.join(par, list(cols), "left_anti")
    return remaining, removed


def follow_deletes(tables: dict[str, DataFrame], specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Deletes all rows that break a CHECK rule and carries out the declared delete actions.

    ``specs`` names parents before their children. A reference breaks when
    removed rows held its value and no remaining row does; its ``on_delete``
    then removes the row ('cascade'), empties the referring columns ('set
    null') or refuses the whole delete ('no action'). References that are
    incomplete or had no parent from the start change nothing. Returns every
    row of every table with ``_removed`` and ``_set_null``.
    """
    done: dict[str, DataFrame] = {}
    for spec in specs:
        broken = F.lit(False)
        for rule in spec.checks:
            broken = broken | check_condition(spec, rule)
        rows = tables[spec.name].withColumn("_removed", broken).withColumn("_set_null", F.lit(False))
        for ref in spec.refs:
            gone = (done[ref.parent].groupBy(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.cols)])
                    .agg(F.bool_and("_removed").alias("_gone")).where("_gone"))
            rows = rows.join(gone, list(ref.cols), "left")
            hit = F.coalesce("_gone", F.lit(False))
            if ref.on_delete == "cascade":
                rows = rows.withColumn("_removed", F.col("_removed") | hit)
            elif ref.on_delete == "set null":
                rows = rows.withColumns({c: F.when(~hit, F.col(c)) for c in ref.cols}
                                        | {"_set_null": F.col("_set_null") | hit})
            elif not rows.where(hit & ~F.col("_removed")).isEmpty():
                raise DanglingReference(f"delete refused: rows still refer to deleted rows through {ref.name}")
            rows = rows.drop("_gone")
        done[spec.name] = cut_lineage(rows.select(*tables[spec.name].columns, "_removed", "_set_null"))
    return done


# ------------------------------------------------------ functional deps

def fd_value_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Per non-NULL ``a``: distinct ``b`` values (NULL counted as one) and rows.

    Two aggregates: (a, b) pairs first, so a hot ``a`` value is already
    reduced to its few distinct ``b`` values before the second shuffle.
    """
    pairs = (df.select(F.col(a).alias("_a"), F.col(b).alias("_b"))
             .where(F.col("_a").isNotNull()).groupBy("_a", "_b").count())
    return pairs.groupBy("_a").agg(F.count(F.lit(1)).alias("distinct_b"),
                                   F.sum("count").alias("rows"))


def fd_violations(df: DataFrame, a: str, b: str) -> DataFrame:
    """Each ``a`` value holding two or more ``b`` values, with its counts."""
    return (fd_value_counts(df, a, b).where(F.col("distinct_b") >= 2)
            .select(F.col("_a").cast("string").alias("determinant"), "distinct_b", "rows"))


def fd_summary(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: distinct determinants, violating ones and their rows."""
    v = fd_value_counts(df, a, b)
    bad = F.col("distinct_b") >= 2
    return v.agg(F.count(F.lit(1)).alias("determinants"),
                 F.count_if(bad).alias("violating_determinants"),
                 F.coalesce(F.sum(F.when(bad, F.col("rows"))), F.lit(0)).cast("long")
                 .alias("violating_rows"))


def rules_for(rules: DataFrame, exempt: Sequence[str] = ("func_dep",)) -> list[tuple[str, str, str]]:
    """The distinct registered rules, sorted; the rules table itself is exempt.

    The rules table is a small catalogue of declarations, so it is read to
    the driver to plan one check per rule.
    """
    rows = (rules.where(~F.col("table_name").isin(*exempt))
            .select("table_name", "a", "b").distinct().collect())
    return sorted((r.table_name, r.a, r.b) for r in rows)


def fd_audit(tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """``fd_summary`` for every registered rule.

    A rule whose table or columns don't exist has nothing to check: its counts are 0.
    """
    parts = []
    for t, a, b in rules_for(rules):
        df = tables.get(t)
        if df is None or a not in df.columns or b not in df.columns:
            summary = rules.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(c) for c in (
                "determinants", "violating_determinants", "violating_rows")])
        else:
            summary = fd_summary(df, a, b)
        parts.append(summary.select(
            F.lit(t).alias("table_name"), F.lit(a).alias("a"), F.lit(b).alias("b"), "*"))
    if not parts:
        return tables[next(iter(tables))].sparkSession.createDataFrame(
            [], "table_name string, a string, b string, determinants bigint, "
                "violating_determinants bigint, violating_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fd_strength(tables: dict[str, DataFrame]) -> DataFrame:
    """How nearly each column determines each other one, for every ordered pair in every table.

    Returns table_name, a, b, determinants (distinct non-NULL values of ``a``)
    and removals (the fewest rows that must go so that ``a`` determines ``b``,
    where NULL equals NULL). All pairs are counted in one pass: rows shrink to
    distinct value pairs before the first shuffle, and a frequent value to one
    row per task before the second.
    """
    counts, names = [], []
    for table, rows in tables.items():
        pairs = [(a, b) for i, a in enumerate(rows.columns) for b in rows.columns[i + 1:]]
        names += [(table, *p) for a, b in pairs for p in ((a, b), (b, a))]
        values = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("x"),
                                    F.col(b).cast("string").alias("y")) for a, b in pairs])
        counts.append(rows.select(F.lit(table).alias("table_name"), F.inline(values)))
    both = counts[0]
    for more in counts[1:]:
        both = both.unionByName(more)
    both = both.groupBy("table_name", "a", "b", "x", "y").count()
    both = both.select("table_name", F.inline(F.array(F.struct("a", "b", F.col("x").alias("value"), "count"),
                                                      F.struct(F.col("b").alias("a"), F.col("a").alias("b"),
                                                               F.col("y").alias("value"), "count"))))
    by_value = both.where("value is not null").groupBy("table_name", "a", "b", "value").agg(
        (F.sum("count") - F.max("count")).alias("extra"))
    found = by_value.groupBy("table_name", "a", "b").agg(F.count("*").alias("determinants"),
                                                         F.sum("extra").alias("removals"))
    every = both.sparkSession.createDataFrame(names, "table_name string, a string, b string")
    return every.join(found, ["table_name", "a", "b"], "left").na.fill(0, ["determinants", "removals"])


def fd_conflicts(existing: DataFrame, incoming: DataFrame, a: str, b: str) -> DataFrame:
    """Incoming rows whose non-NULL ``a`` is stored with a different ``b``."""
    stored = existing.select(F.col(a).alias("_a"), F.col(b).alias("_b")).distinct()
    cond = (incoming[a] == stored["_a"]) & ~incoming[b].eqNullSafe(stored["_b"])
    return incoming.where(F.col(a).isNotNull()).join(stored, cond, "left_semi")


def fd_batch_conflicts(existing: DataFrame, batch: DataFrame, a: str, b: str) -> DataFrame:
    """Batch rows whose ``a`` is held, by a stored or another batch row, with
    another ``b``: exactly the rows whose ``a`` has two or more ``b`` values
    over stored and batch rows together."""
    both = existing.select(a, b).unionByName(batch.select(a, b))
    bad = fd_value_counts(both, a, b).where(F.col("distinct_b") >= 2).select(
        F.col("_a").alias(a))
    return batch.join(bad, a, "left_semi")


# Row decisions in fd_replay.
UNDECIDED, ACCEPTED, REJECTED = 0, 1, -1


def _earliest_other(rows: DataFrame, a: str, b: str, status_ok: Column, tag: str) -> DataFrame:
    """Per ``a``: the first and second smallest first-load-order over its
    distinct ``b`` values, among rows meeting ``status_ok``."""
    firsts = (rows.where(status_ok & F.col(a).isNotNull())
              .groupBy(F.col(a).alias("_a"), F.col(b).alias("_b"))
              .agg(F.min("_order").alias("_m")))
    best = firsts.groupBy("_a").agg(F.min_by(F.struct("_m", "_b"), "_m").alias("_best"))
    second = (firsts.join(best, "_a")
              .where(~F.col("_b").eqNullSafe(F.col("_best._b")))
              .groupBy("_a").agg(F.min("_m").alias("_m2")))
    return (best.join(second, "_a", "left")
            .select(F.col("_a").alias(a), F.col("_best._b").alias(f"_b1{tag}"),
                    F.col("_best._m").alias(f"_m1{tag}"), F.col("_m2").alias(f"_m2{tag}")))


def _earlier_different(state: DataFrame, cur: DataFrame, a: str, b: str, status_ok: Column,
                       tag: str) -> tuple[DataFrame, Column]:
    """Joins the per-``a`` firsts of ``state`` onto ``cur`` and returns TRUE
    where an earlier row meeting ``status_ok`` has the same ``a`` and a
    different ``b``."""
    firsts = _earliest_other(state, a, b, status_ok, tag)
    joined = cur.join(firsts, a, "left")
    earliest = F.when(F.col(b).eqNullSafe(F.col(f"_b1{tag}")), F.col(f"_m2{tag}")) \
                .otherwise(F.col(f"_m1{tag}"))
    flag = F.coalesce(F.col(a).isNotNull() & (earliest < F.col("_order")), F.lit(False))
    return joined, flag


def fd_replay(rows: DataFrame, rules: Sequence[tuple[str, str]], order: str,
              accepted: DataFrame | None = None) -> DataFrame:
    """Decides which rows survive when inserted one at a time in ``order``.

    A row is accepted when, for every rule ``a -> b``, its ``a`` is NULL or
    every earlier accepted row with that ``a`` has the same ``b``
    (null-safe); a rejected row is stored nowhere. Rows given in
    ``accepted`` are already stored and come before all others.

    Rows with equal values in the rules' columns share one fate: a repeat of
    an accepted row contradicts nothing, and what rejected a row also rejects
    its repeats. So only the distinct combinations are decided, each at the
    place of its first row, and joined back. Returns the rows with
    ``accepted`` and ``broken_rule`` (the first rule that rejected the
    combination). Of ``accepted`` only the rules' columns are read.
    """
    if not rules:
        return rows.select("*", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("broken_rule"))
    values = rule_columns(rules)
    firsts = rows.groupBy(*values).agg(F.min(F.col(order).cast("long")).alias("_order"))
    fate = _decided(firsts, rules, None if accepted is None else accepted.select(*values).distinct())
    fate = fate.select(*[F.col(c).alias(f"_v{i}") for i, c in enumerate(values)], "accepted", "broken_rule")
    same = F.lit(True)
    for i, c in enumerate(values):
        same = same & rows[c].eqNullSafe(fate[f"_v{i}"])
    return rows.join(fate, same).select(*[rows[c] for c in rows.columns], "accepted", "broken_rule")


def rule_columns(rules: Sequence[tuple[str, str]]) -> list[str]:
    """The columns that rules ``a -> b`` speak of, each once."""
    return list(dict.fromkeys(c for rule in rules for c in rule))


def _decided(rows: DataFrame, rules: Sequence[tuple[str, str]], accepted: DataFrame | None) -> DataFrame:
    """Decides distinct combinations (the rules' columns and ``_order``).

    Works in rounds: a row is rejected once an earlier accepted row
    contradicts it, and accepted once no earlier row that is still possibly
    accepted contradicts it. The earliest undecided row is always decided, so
    the rounds end; each is a few aggregates on (a, b) pairs and is
    checkpointed.
    """
    cols = rule_columns(rules)
    state = rows.withColumn("_status", F.lit(UNDECIDED)) \
                .withColumn("_rule", F.lit(None).cast("string")) \
                .withColumn("_given", F.lit(False))
    if accepted is not None:
        given = (accepted.select(*cols)
                 .withColumn("_order", F.lit(-(2 ** 63)).cast("long"))
                 .withColumn("_status", F.lit(ACCEPTED))
                 .withColumn("_rule", F.lit(None).cast("string"))
                 .withColumn("_given", F.lit(True)))
        state = given.unionByName(state)
    state = cut_lineage(state)
    while True:
        pending = state.where(F.col("_status") == UNDECIDED).limit(1).count()
        if pending == 0:
            break
        cur = state
        reject_any, rule_name, accept_all = F.lit(False), F.lit(None).cast("string"), F.lit(True)
        for i, (a, b) in enumerate(rules):
            cur, rej = _earlier_different(state, cur, a, b, F.col("_status") == ACCEPTED, f"r{i}")
            cur, blk = _earlier_different(state, cur, a, b, F.col("_status") != REJECTED, f"n{i}")
            cur = cur.withColumn(f"_rej{i}", rej).withColumn(f"_blk{i}", blk)
            reject_any = reject_any | F.col(f"_rej{i}")
            rule_name = F.coalesce(rule_name, F.when(F.col(f"_rej{i}"), F.lit(f"{a}->{b}")))
            accept_all = accept_all & ~F.col(f"_blk{i}")
        und = F.col("_status") == UNDECIDED
        cur = cur.select(
            *cols, "_order", "_given",
            F.when(und & reject_any, F.lit(REJECTED))
             .when(und & accept_all, F.lit(ACCEPTED))
             .otherwise(F.col("_status")).alias("_status"),
            F.when(und & reject_any, rule_name).otherwise(F.col("_rule")).alias("_rule"))
        state = cut_lineage(cur)
    return (state.where(~F.col("_given"))
            .select(*cols, (F.col("_status") == ACCEPTED).alias("accepted"),
                    F.col("_rule").alias("broken_rule")))


class DanglingReference(ValueError):
    """A delete would leave rows referring to removed rows."""


def refuse_dangling(remaining: DataFrame, cols: Sequence[str], deleted_parents: DataFrame,
                    parent_cols: Sequence[str], name: str) -> None:
    """Raises when a remaining row still refers, through a key with no
    delete action, to a deleted parent row (NULL references never do)."""
    par = deleted_parents.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
    dangling = remaining.where(_key_complete(cols)).join(par, list(cols), "left_semi")
    if dangling.limit(1).count():
        raise DanglingReference(f"delete refused: rows still refer to deleted rows through {name}")


def insert_rows(target: DataFrame, rows: DataFrame, spec: TableSpec,
                parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Validated append: (new table, rejected rows with ``reason``).

    Incoming rows are checked against the column, check and NOT NULL rules,
    the references to ``parents``, and the key: a key already stored or
    repeated earlier in the batch (by ``spec.order``) is rejected.
    """
    checked = rows.withColumn("reason", row_reasons(rows, spec))
    for ref in spec.refs:
        checked = reference_reason(checked, ref, parents[ref.parent])
        checked = checked.withColumn("reason", F.coalesce(
            "reason", F.when(F.col(f"_ref_{ref.name}"), F.lit(f"foreign_key:{ref.name}")))) \
            .drop(f"_ref_{ref.name}")
    key = list(spec.key)
    stored = target.select(*key).distinct().withColumn("_stored", F.lit(True))
    checked = checked.join(stored, key, "left").withColumn("reason", F.coalesce(
        "reason", F.when(F.col("_stored"), F.lit("duplicate_key")))).drop("_stored")
    order = spec.order or key[0]
    first = F.row_number().over(Window.partitionBy(*key, F.col("reason").isNull()).orderBy(order))
    checked = checked.withColumn("reason", F.coalesce(
        "reason", F.when(first > 1, F.lit("duplicate_key"))))
    accepted = checked.where(F.col("reason").isNull()).select(*target.columns)
    return target.unionByName(accepted), checked.where(F.col("reason").isNotNull())


def checked_update(target: DataFrame, set_exprs: dict[str, Column], where: Column, spec: TableSpec,
                   parents: dict[str, DataFrame]) -> DataFrame:
    """Sets columns on rows where ``where`` is TRUE and rechecks each of these rows as a whole.

    A row that then breaks a column limit, NOT NULL, check or changed
    reference is refused and stays as it was. Adds ``_hit`` (the row was to
    change) and ``_refused`` (the first broken rule in that order, or NULL).
    Key columns can't be set, so keys stay as unique as they were.
    """
    if set(set_exprs) & set(spec.key):
        raise ValueError(f"the key of {spec.name} can't be updated")
    hit = F.coalesce(where, F.lit(False))
    rows = target.withColumns({"_hit": hit, "_old": F.struct(*set_exprs)} | {
        c: F.when(hit, e).otherwise(F.col(c)) for c, e in set_exprs.items()})
    broken = [F.when(cond, F.lit(f"{problem}:{c}")) for c, problem, cond in _problem_flags(spec)]
    broken += [F.when(F.col(c).isNull(), F.lit(f"not_null:{rule}")) for rule, c in spec.not_null.items()]
    broken += [F.when(check_condition(spec, rule), F.lit(f"check:{rule}")) for rule in spec.checks]
    for ref in spec.refs:
        if set(ref.cols) & set(set_exprs):
            rows = reference_reason(rows, ref, parents[ref.parent])
            broken.append(F.when(F.col(f"_ref_{ref.name}"), F.lit(f"foreign_key:{ref.name}")))
    rows = rows.withColumn("_refused", F.when(F.col("_hit"), F.coalesce(F.lit(None).cast("string"), *broken)))
    return rows.select(*[F.when(F.col("_refused").isNotNull(), F.col("_old")[c]).otherwise(F.col(c)).alias(c)
                         if c in set_exprs else F.col(c) for c in target.columns], "_hit", "_refused")

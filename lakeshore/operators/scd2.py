"""Type 2 history: keep every version of a changing record.

A history table holds one row per version of a business key, with a change
fingerprint (hash of the tracked columns), a version number, a flag ('N'
current, 'Y' historical) and validity bounds. ``Scd2Spec`` names those
columns; two presets cover opportunities (processing-time versions, an open
end of NULL) and members (effective-dated versions ending 9999-12-31).

One run compares the current rows with a source extract:

* a current row whose key has a usable source row with another (or no
  stored) fingerprint is closed: flag 'Y', end = the new version's start;
* a usable source row whose key keeps no unchanged current row is inserted
  as version max + 1;
* everything else, including non-current rows and keys absent from the
  source, passes unchanged (no deletes, no Type 1 updates).

The run is planned as one left join of the history to the source on the
key, one aggregate per key (reusing that join's partitioning) and one join
of the source to those per-key facts: no self-joins of the history, and the
aggregate is partial, so a key with many versions is combined map-side.

Source rows with a NULL key part, or whose key has several differing rows,
cannot be applied; ``split_source`` sets them aside with a reason, and
identical repeats count once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.hashing import next_version, row_hash, values_equal

# Sentinel end date of a current member version.
OPEN_END_DATE = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Scd2Spec:
    """Column names and flag values of one Type 2 table."""
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    flag: str
    version: str
    hash: str
    start: str
    end: str
    end_type: str
    open_end: object = None
    current: str = "N"
    closed: str = "Y"

    @property
    def data_columns(self) -> tuple[str, ...]:
        """History columns that come from the source row."""
        bookkeeping = {self.flag, self.version, self.hash, self.start, self.end}
        return tuple(c for c in self.columns if c not in bookkeeping)


OPPTY_KEYS = ("SLS_OPPTY_SRC_OPPTY_SHT_UID", "GEO_NM", "OPPTY_CLOSE_CLDR_DT")
# Tracked opportunity columns, in fingerprint order.
OPPTY_TRACKED = ("SLS_OPPTY_NM", "GEO_CD", "SLS_OPPTY_DN", "SLS_OPPTY_STAT_NM", "SLS_CHNL_RTE_NM",
                 "SLS_OPPTY_FCST_CATG_NM", "OPPTY_WIN_OR_LOSS_FISC_YR_NM",
                 "OPPTY_CLOSE_FISC_YR_QTR_DSPLY_CD", "TOV_USD_AM", "SLS_OPPTY_PIPELN_XCLSN_IND",
                 "SRC_SYS_NM", "OTHR_PARTY_SITE_INSTNC_ID", "SLS_TTY_ID", "TOP_PRNT_SLS_TTY_ID")
OPPTY_SPEC = Scd2Spec(
    keys=OPPTY_KEYS, tracked=OPPTY_TRACKED,
    columns=OPPTY_KEYS + OPPTY_TRACKED + ("INSERTED_TIMESTAMP", "HASH_VALUE", "VERSION", "FLAG",
                                          "UPDATED_TIMESTAMP"),
    flag="FLAG", version="VERSION", hash="HASH_VALUE", start="INSERTED_TIMESTAMP",
    end="UPDATED_TIMESTAMP", end_type="timestamp", open_end=None)
MEMBER_SPEC = Scd2Spec(
    keys=("id",), tracked=("job", "address"),
    columns=("id", "job", "address", "flag", "version", "hash_value", "start_date", "end_date"),
    flag="flag", version="version", hash="hash_value", start="start_date", end="end_date",
    end_type="date", open_end=OPEN_END_DATE)


def _null_key(keys) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def split_source(source: DataFrame, keys: tuple[str, ...], payload: tuple[str, ...]):
    """Separates usable source rows (one per key) from rows that cannot apply.

    Per key, the smallest and largest payload struct are aggregated (a
    partial, map-side combinable aggregate); the key is usable when they are
    equal, i.e. all its rows are identical. Returns ``(usable, rejected)``;
    ``rejected`` keeps every offending row, copies included, with
    ``reason`` 'null key' or 'repeated key'.
    """
    null_key = _null_key(keys)
    clean = source.filter(~null_key)
    payload_struct = F.struct(*[F.col(c) for c in payload])
    per_key = clean.groupBy(*keys).agg(F.min(payload_struct).alias("_lo"),
                                       F.max(payload_struct).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    usable = per_key.filter(same).select(*keys, "_lo.*")
    conflicting = per_key.filter(~same).select(*keys)
    rejected = (source.filter(null_key).withColumn("reason", F.lit("null key"))
                .unionByName(clean.join(conflicting, list(keys), "left_semi")
                             .withColumn("reason", F.lit("repeated key"))))
    return usable, rejected


def split_current_history(target: DataFrame, spec: Scd2Spec):
    """Current rows (flag 'N') and every other row."""
    is_current = F.coalesce(F.col(spec.flag) == F.lit(spec.current), F.lit(False))
    return target.filter(is_current), target.filter(~is_current)


def _typed(value, type_name: str) -> Column:
    return F.lit(value).cast(type_name)


def stamp_new_version(rows: DataFrame, spec: Scd2Spec, start: Column, version: Column) -> DataFrame:
    """Marks rows as the current version: flag, start, open end, version."""
    return rows.withColumns({
        spec.flag: F.lit(spec.current),
        spec.start: start,
        spec.end: _typed(spec.open_end, spec.end_type),
        spec.version: version,
    })


def apply_changes(usable: DataFrame, target: DataFrame, spec: Scd2Spec, new_start: Column,
                  compare: str = "hash") -> DataFrame:
    """One Type 2 run of ``usable`` (one row per key) against ``target``.

    ``new_start`` is evaluated over the source row: the start of an inserted
    version and the end of the version it closes (a run timestamp, or the
    source's own start date). ``compare='hash'`` detects a change by the
    stored fingerprint (NULL counts as changed); ``'values'`` compares the
    tracked columns themselves, NULL equal only to NULL.

    Returns the new history with an ``_action`` column: history, unchanged,
    absent, closed, inserted_new, inserted_changed or reinserted.
    """
    keys = list(spec.keys)
    src_cols = [c for c in usable.columns if c not in keys]
    src = usable.select(*keys, F.struct(*[F.col(c) for c in src_cols],
                                        row_hash(spec.tracked).alias("_hash"),
                                        new_start.alias("_start")).alias("_src"))
    joined = target.join(src, keys, "left")
    is_current = F.coalesce(F.col(spec.flag) == F.lit(spec.current), F.lit(False))
    if compare == "hash":
        same = F.col(spec.hash).isNotNull() & (F.col(spec.hash) == F.col("_src._hash"))
    elif compare == "values":
        same = values_equal([F.col(c) for c in spec.tracked],
                            [F.col(f"_src.{c}") for c in spec.tracked])
    else:
        raise ValueError(f"compare must be 'hash' or 'values', not {compare!r}")
    action = (F.when(~is_current, "history").when(F.col("_src").isNull(), "absent")
              .when(same, "unchanged").otherwise("closed"))
    classified = joined.withColumn("_action", action)
    closing = F.col("_action") == "closed"
    updated = classified.withColumns({
        spec.flag: F.when(closing, F.lit(spec.closed)).otherwise(F.col(spec.flag)),
        spec.end: F.when(closing, F.col("_src._start").cast(spec.end_type)).otherwise(F.col(spec.end)),
    })
    per_key = (classified.groupBy(*keys)
               .agg(F.max(spec.version).alias("_max_version"),
                    F.max(F.col("_action") == "unchanged").alias("_kept"),
                    F.max(F.col("_action") == "closed").alias("_closed")))
    candidates = src.join(per_key, keys, "left")
    inserts = candidates.filter(~F.coalesce(F.col("_kept"), F.lit(False)))
    inserted_action = (F.when(F.col("_max_version").isNull(), "inserted_new")
                       .when(F.col("_closed"), "inserted_changed").otherwise("reinserted"))
    inserted = inserts.select(
        *keys,
        *[F.col(f"_src.{c}").alias(c) for c in spec.data_columns if c not in keys],
        F.col("_src._hash").alias(spec.hash),
        F.col("_src._start").alias("_new_start"),
        next_version(F.col("_max_version")).alias("_new_version"),
        inserted_action.alias("_action"))
    inserted = stamp_new_version(inserted, spec, F.col("_new_start"), F.col("_new_version"))
    out_cols = [*spec.columns, "_action"]
    return updated.select(*out_cols).unionByName(inserted.select(*out_cols))


def history_only(result: DataFrame, spec: Scd2Spec) -> DataFrame:
    return result.select(*spec.columns)


def snapshot_history(source: DataFrame, target: DataFrame, run_ts: dt.datetime,
                     spec: Scd2Spec = OPPTY_SPEC, compare: str = "hash"):
    """Type 2 history in processing time from a full extract.

    Closed versions end, and new versions start, at ``run_ts`` (one value per
    run, passed in so reruns repeat). Returns ``(result, rejected)``; the
    result carries ``_action``.
    """
    payload = tuple(c for c in source.columns if c not in spec.keys)
    usable, rejected = split_source(source, spec.keys, payload)
    micros = int(run_ts.timestamp() * 1_000_000)
    start = F.timestamp_micros(F.lit(micros))
    return apply_changes(usable, target, spec, start, compare), rejected


def merge_extract(extract: DataFrame, target: DataFrame, spec: Scd2Spec = MEMBER_SPEC):
    """Type 2 merge of one effective-dated extract.

    A closed version ends at the source row's start date (even when that is
    earlier than the version's own start); an inserted one starts there and
    stays open until 9999-12-31. Returns ``(result, rejected)``.
    """
    payload = tuple(c for c in spec.data_columns if c not in spec.keys) + (spec.start,)
    usable, rejected = split_source(extract.select(*spec.keys, *payload), spec.keys, payload)
    return apply_changes(usable, target, spec, F.col(spec.start)), rejected


def merge_replay(feed: DataFrame, target: DataFrame, extract_col: str = "extract_date",
                 spec: Scd2Spec = MEMBER_SPEC) -> DataFrame:
    """Applies every extract of ``feed``, in ``extract_col`` order, in one pass.

    Equivalent to calling ``merge_extract`` once per extract, but without a
    driver loop. After a key's first usable row, all its current rows carry
    that row's fingerprint, so later extracts only act when the fingerprint
    changes from the key's previous usable row: each change closes the
    current version and inserts the next. Per key, the usable rows are one
    per extract, so the window over them is bounded by the number of
    extracts, however many rows the history holds.
    """
    keys = list(spec.keys)
    payload = tuple(c for c in spec.data_columns if c not in spec.keys) + (spec.start,)
    steps, _ = split_source(feed.select(*keys, extract_col, *payload),
                            spec.keys + (extract_col,), payload)
    w = Window.partitionBy(*keys).orderBy(extract_col)
    later = w.rowsBetween(1, Window.unboundedFollowing)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (steps.withColumn("_hash", row_hash(spec.tracked))
             .withColumn("_step", F.row_number().over(w))
             .withColumn("_change", F.coalesce(F.col("_hash") != F.lag("_hash").over(w), F.lit(False)))
             .withColumn("_change_rank", F.sum(F.col("_change").cast("int")).over(so_far))
             .withColumn("_next_change",
                         F.first(F.when(F.col("_change"), F.col(spec.start)), ignorenulls=True).over(later)))
    first = steps.filter(F.col("_step") == 1).select(
        *keys, F.col("_hash").alias("_h1"), F.col(spec.start).alias("_d1"),
        F.col("_next_change").alias("_first_change"))

    joined = target.join(first, keys, "left")
    is_current = F.coalesce(F.col(spec.flag) == F.lit(spec.current), F.lit(False))
    matches_first = F.col(spec.hash).isNotNull() & (F.col(spec.hash) == F.col("_h1"))
    new_end = (F.when(~is_current | F.col("_h1").isNull(), None)
               .when(~matches_first, F.col("_d1"))
               .otherwise(F.col("_first_change")))
    updated = (joined.withColumn("_new_end", new_end)
               .withColumns({
                   spec.flag: F.when(F.col("_new_end").isNotNull(), F.lit(spec.closed)).otherwise(F.col(spec.flag)),
                   spec.end: F.coalesce(F.col("_new_end").cast(spec.end_type), F.col(spec.end)),
               }))
    per_key = joined.groupBy(*keys).agg(
        F.max(spec.version).alias("_base"),
        F.max(is_current & matches_first).alias("_kept"))
    kept = F.coalesce(F.col("_kept"), F.lit(False))
    ins = (steps.filter((F.col("_step") == 1) | F.col("_change"))
           .join(per_key, keys, "left")
           .filter(~((F.col("_step") == 1) & kept)))
    base = F.coalesce(F.col("_base"), F.lit(0))
    version = F.when(F.col("_step") == 1, base + 1).otherwise(
        base + F.when(kept, 0).otherwise(1) + F.col("_change_rank"))
    open_end = _typed(spec.open_end, spec.end_type)
    inserted = ins.select(
        *keys, *[F.col(c) for c in spec.data_columns if c not in keys], F.col(spec.start),
        F.when(F.col("_next_change").isNotNull(), F.lit(spec.closed)).otherwise(F.lit(spec.current)).alias(spec.flag),
        version.cast("int").alias(spec.version),
        F.col("_hash").alias(spec.hash),
        F.coalesce(F.col("_next_change").cast(spec.end_type), open_end).alias(spec.end))
    return updated.select(*spec.columns).unionByName(inserted.select(*spec.columns))


def as_of_each(history: DataFrame, days: list[dt.date], spec: Scd2Spec) -> DataFrame:
    """Each key's version at the start (UTC) of each of ``days``, with that day as ``as_of``.

    A version covers the instants from its start up to, not including, its end. It is
    repeated only for the days it covers; of several versions of a key that cover
    one, the highest stands for it.
    """
    instant = lambda day: F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
    covers = lambda day: (F.col(spec.start) <= instant(day)) & (F.col(spec.end).isNull() | (F.col(spec.end) > instant(day)))
    covered = history.withColumn("as_of", F.explode(F.filter(F.array(*[F.lit(day) for day in days]), covers)))
    rest = [c for c in spec.columns if c not in spec.keys]
    return (covered.groupBy("as_of", *spec.keys).agg(F.max_by(F.struct(*rest), spec.version).alias("_version"))
            .select("as_of", *spec.keys, "_version.*"))


def hash_audit(history: DataFrame, spec: Scd2Spec, ident: tuple[str, ...]) -> DataFrame:
    """History rows whose stored fingerprint is missing or stale."""
    computed = row_hash(spec.tracked)
    return (history.withColumn("computed_hash", computed)
            .filter(F.col(spec.hash).isNull() | (F.col(spec.hash) != F.col("computed_hash")))
            .select(*ident, spec.hash, "computed_hash"))


# ---------------------------------------------------------------------------
# The run as separate steps
#
# ``apply_changes`` plans a run as one join, one aggregate and one join back.
# The steps below express the same run the way it is usually described:
# new and changed rows, expired rows, retained rows, assembled by union; or,
# for effective-dated tables, a MERGE staged with a merge key. Both
# compositions give the same table as ``apply_changes``.
# ---------------------------------------------------------------------------

def _with_source_hash(usable: DataFrame, spec: Scd2Spec) -> DataFrame:
    return usable.withColumn("_src_hash", row_hash(spec.tracked))


def _kept_keys(usable: DataFrame, current: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Keys whose current rows include one with the source's fingerprint."""
    src = _with_source_hash(usable, spec).select(*spec.keys, "_src_hash")
    return (current.join(src, list(spec.keys), "inner")
            .filter(F.col(spec.hash).isNotNull() & (F.col(spec.hash) == F.col("_src_hash")))
            .select(*spec.keys).distinct())


def scd2_new_and_changed(usable: DataFrame, current: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Source rows whose key keeps no current row with the same fingerprint."""
    return _with_source_hash(usable, spec).join(_kept_keys(usable, current, spec),
                                                list(spec.keys), "left_anti")


def scd2_expire(current: DataFrame, usable: DataFrame, spec: Scd2Spec, new_start: Column) -> DataFrame:
    """Current rows whose key has a source row with another (or no stored)
    fingerprint: flag 'Y', end = the new version's start."""
    src = _with_source_hash(usable, spec).select(*spec.keys, "_src_hash", new_start.alias("_start"))
    changed = (current.join(src, list(spec.keys), "inner")
               .filter(F.col(spec.hash).isNull() | (F.col(spec.hash) != F.col("_src_hash"))))
    return changed.withColumns({
        spec.flag: F.lit(spec.closed),
        spec.end: F.col("_start").cast(spec.end_type),
    }).select(*spec.columns)


def scd2_retain(current: DataFrame, usable: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Current rows that stay current: unchanged, or absent from the source."""
    src = _with_source_hash(usable, spec).select(*spec.keys, "_src_hash")
    joined = current.join(src, list(spec.keys), "left")
    keep = F.col("_src_hash").isNull() | (F.col(spec.hash).isNotNull() &
                                          (F.col(spec.hash) == F.col("_src_hash")))
    return joined.filter(keep).select(*spec.columns)


def scd2_assemble(history: DataFrame, expired: DataFrame, inserted: DataFrame,
                  retained: DataFrame) -> DataFrame:
    """The full table from its four disjoint parts."""
    return history.unionByName(expired).unionByName(inserted).unionByName(retained)


def _highest_versions(target: DataFrame, spec: Scd2Spec) -> DataFrame:
    return target.groupBy(*spec.keys).agg(F.max(spec.version).alias("_max_version"))


def scd2_composed(usable: DataFrame, target: DataFrame, spec: Scd2Spec, new_start: Column) -> DataFrame:
    """One run assembled from its steps (same result as ``apply_changes``)."""
    current, history = split_current_history(target, spec)
    fresh = scd2_new_and_changed(usable, current, spec).join(
        _highest_versions(target, spec), list(spec.keys), "left")
    inserted = stamp_new_version(
        fresh.withColumn(spec.hash, F.col("_src_hash")), spec, new_start,
        next_version(F.col("_max_version"))).select(*spec.columns)
    return scd2_assemble(history.select(*spec.columns), scd2_expire(current, usable, spec, new_start),
                         inserted, scd2_retain(current, usable, spec))


def scd2_changed_with_version(usable: DataFrame, target: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Source rows whose key has stored rows but no current row with the same
    fingerprint, each with the key's highest stored version."""
    current, _ = split_current_history(target, spec)
    with_version = _with_source_hash(usable, spec).join(_highest_versions(target, spec),
                                                        list(spec.keys), "inner")
    return with_version.join(_kept_keys(usable, current, spec), list(spec.keys), "left_anti")


def scd2_stage_updates(usable: DataFrame, changed: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Rows to merge: every source row keyed by its own key, plus a second
    copy of each changed row with a NULL merge key, which can match no
    stored row and is therefore inserted."""
    key = F.struct(*[F.col(k) for k in spec.keys])
    src = _with_source_hash(usable, spec)
    by_key = src.withColumn("_merge_key", key)
    forced = (changed.select(*src.columns)
              .withColumn("_merge_key", F.lit(None).cast(by_key.schema["_merge_key"].dataType)))
    return by_key.unionByName(forced)


def merge_update_matched(target: DataFrame, staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """MERGE's matched action: a current stored row whose merge key matches a
    staged row with another (or no stored) fingerprint is closed at the
    staged row's start; every other stored row passes through."""
    key = F.struct(*[F.col(k) for k in spec.keys])
    matches = staged.filter(F.col("_merge_key").isNotNull()).select(
        F.col("_merge_key").alias("_mk"), F.col("_src_hash"), F.col(spec.start).alias("_new_start"))
    joined = target.withColumn("_key", key).join(matches, F.col("_key") == F.col("_mk"), "left")
    is_current = F.coalesce(F.col(spec.flag) == F.lit(spec.current), F.lit(False))
    close = (is_current & F.col("_mk").isNotNull() &
             (F.col(spec.hash).isNull() | (F.col(spec.hash) != F.col("_src_hash"))))
    return joined.withColumns({
        spec.flag: F.when(close, F.lit(spec.closed)).otherwise(F.col(spec.flag)),
        spec.end: F.when(close, F.col("_new_start").cast(spec.end_type)).otherwise(F.col(spec.end)),
    }).select(*spec.columns)


def merge_insert_unmatched(target: DataFrame, staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """MERGE's not-matched action: staged rows whose merge key matches no
    stored row (including every NULL merge key) become new current versions,
    numbered one above the key's highest stored version."""
    stored_keys = target.select(F.struct(*[F.col(k) for k in spec.keys]).alias("_mk")).distinct()
    unmatched = staged.join(stored_keys, staged["_merge_key"] == stored_keys["_mk"], "left_anti")
    with_version = unmatched.join(_highest_versions(target, spec), list(spec.keys), "left")
    return stamp_new_version(with_version.withColumn(spec.hash, F.col("_src_hash")), spec,
                             F.col(spec.start), next_version(F.col("_max_version"))).select(*spec.columns)


def scd2_merge(extract: DataFrame, target: DataFrame, spec: Scd2Spec = MEMBER_SPEC):
    """Effective-dated Type 2 merge as a staged MERGE against the pre-merge
    target (same result as ``merge_extract``). Returns ``(history, rejected)``."""
    payload = tuple(c for c in spec.data_columns if c not in spec.keys) + (spec.start,)
    usable, rejected = split_source(extract.select(*spec.keys, *payload), spec.keys, payload)
    staged = scd2_stage_updates(usable, scd2_changed_with_version(usable, target, spec), spec)
    merged = merge_update_matched(target, staged, spec).unionByName(
        merge_insert_unmatched(target, staged, spec))
    return merged, rejected


def scd2_snapshot(source: DataFrame, target: DataFrame, run_ts: dt.datetime,
                  spec: Scd2Spec = OPPTY_SPEC):
    """Processing-time Type 2 run from a full extract: the new history (one
    planned run) and the extract rows that could not be applied."""
    result, rejected = snapshot_history(source, target, run_ts, spec)
    return history_only(result, spec), rejected

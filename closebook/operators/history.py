"""Cost-center history (SCD Type 2), built from a change feed that may contain duplicate and late-arriving changes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from closebook.functions.times import epoch_micros, timestamp_ntz_literal
from closebook.plans.joins import join_ranges, skew_join
from closebook.plans.ordering import (
    SLICE_COLUMNS,
    stage_sorted_slices,
    with_nearest_non_null,
)
from closebook.plans.staging import stage
from closebook.schemas import CENTER_ID, CENTERS, PERIOD_ID

TRACKED_COLUMNS = [
    "cost_center_code",
    "cost_center_name",
    "parent_cost_center_id",
    "allocation_weight",
    "is_active",
]
CHANGE_COLUMNS = [
    "change_id",
    CENTER_ID,
    "change_type",
    "changed_date_time",
    *TRACKED_COLUMNS,
]


@dataclass(frozen=True)
class MergedCenters:
    """The merged master table, with a ``merge_action`` per row, and the rows the merge replaced or deleted."""

    centers: DataFrame
    displaced: DataFrame


def build_timeline(changes: DataFrame) -> DataFrame:
    """Deduplicate the changes, including deletes, and add a ``valid_to`` to each.

    Only the last change per center and timestamp matters, so one aggregation removes both
    redeliveries and zero-length versions. The output can be passed back in together with newer changes.
    """
    deduplicated = (
        changes.groupBy(CENTER_ID, "changed_date_time")
        .agg(expr(f"max_by(struct({', '.join(CHANGE_COLUMNS)}), change_id) AS change"))
        .select("change.*")
    )
    sorted_changes = stage_sorted_slices(deduplicated, [CENTER_ID, "changed_date_time"])
    return with_nearest_non_null(
        sorted_changes, [CENTER_ID], "changed_date_time", after="valid_to"
    ).drop(*SLICE_COLUMNS)


def compute_timeline_updates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the delta from applying ``changes`` to ``stored``, the existing timeline of the affected centers.

    Rows flagged ``is_outdated`` come from ``stored`` with all its columns; the rest are new. A change whose
    ``valid_to`` has moved yields one row of each kind, and an unaffected change yields none.
    """
    rebuilt = stage(build_timeline(stored.select(*CHANGE_COLUMNS).unionByName(changes)))
    join_keys = ["change_id", "valid_to"]
    outdated = skew_join(
        stored, rebuilt.select(*join_keys), join_keys, "left_anti"
    ).selectExpr("*", "true AS is_outdated")
    added = skew_join(
        rebuilt, stored.select(*join_keys), join_keys, "left_anti"
    ).selectExpr("*", "false AS is_outdated")
    return outdated.unionByName(added, allowMissingColumns=True)


def get_versions(center_timeline: DataFrame) -> DataFrame:
    """Return one row per center version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return center_timeline.filter("change_type != 'D'").selectExpr(
        "change_id",
        CENTER_ID,
        "changed_date_time AS valid_from",
        "valid_to",
        *TRACKED_COLUMNS,
    )


def get_versions_as_of(center_versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each center valid at ``as_of``, including inactive centers."""
    as_of_ts = timestamp_ntz_literal(as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return center_versions.filter((col("valid_from") <= as_of_ts) & not_expired).select(
        CENTER_ID, *TRACKED_COLUMNS
    )


def get_centers_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Like ``get_versions_as_of``, but uses one aggregation over the change feed, for when no history is stored."""
    prior_changes = changes.filter(
        col("changed_date_time") <= timestamp_ntz_literal(as_of)
    )
    return (
        _get_latest_changes(prior_changes)
        .filter("change.change_type != 'D'")
        .select("change.*")
        .select(CENTER_ID, *TRACKED_COLUMNS)
    )


def get_snapshots_at_close(center_versions: DataFrame, periods: DataFrame) -> DataFrame:
    """Return a snapshot of the active centers as of each period's close."""
    return join_ranges(
        periods.select(PERIOD_ID, "closed_date_time"),
        epoch_micros("closed_date_time"),
        center_versions.filter("is_active"),
        low=epoch_micros("valid_from"),
        high=epoch_micros("valid_to") - 1,
    ).select(
        PERIOD_ID, CENTER_ID, *(name for name in TRACKED_COLUMNS if name != "is_active")
    )


def merge_changes(centers: DataFrame, changes: DataFrame) -> MergedCenters:
    """Apply each center's latest change as an upsert or delete, unless the master row is at least as recent."""
    is_newer = "ifnull(modified_date_time < change.changed_date_time, true)"
    joined = (
        centers.selectExpr("*", "true AS in_master")
        .join(_get_latest_changes(changes), CENTER_ID, "full")
        .selectExpr("*", f"change IS NOT NULL AND {is_newer} AS applies")
    )
    update_exprs = {
        **{name: f"IF(applies, change.{name}, {name})" for name in TRACKED_COLUMNS},
        "created_date_time": "IF(in_master, created_date_time, change.changed_date_time)",
        "modified_date_time": "IF(applies, change.changed_date_time, modified_date_time)",
    }
    merged = joined.filter("NOT applies OR change.change_type != 'D'").selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in CENTERS.columns),
        "CASE WHEN in_master IS NULL THEN 'INSERTED' WHEN applies THEN 'UPDATED' ELSE 'KEPT' END AS merge_action",
    )
    displaced = joined.filter("in_master AND applies").selectExpr(
        *CENTERS.columns,
        "modified_date_time AS valid_from",
        "change.changed_date_time AS valid_to",
        "IF(change.change_type = 'D', 'REMOVED', 'REPLACED') AS displaced_by",
    )
    return MergedCenters(merged, displaced)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(CENTER_ID).agg(
        expr(
            f"max_by(struct({', '.join(CHANGE_COLUMNS)}), struct(changed_date_time, change_id)) AS change"
        )
    )

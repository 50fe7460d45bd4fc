"""What each release of the exploited-vulnerability catalogue changed against the one before it.

Every entry counts twice: as it stands in its own release and as what the next release is compared
with. One grouping by release and id then holds both sides, so the releases are never joined to each
other and the work grows with the entries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.text import blank
from threatlens.plans.ingest import kev_entries, valid_snapshots

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
COMPARED = ["date_added", "due_date", "product", "required_action", "vendor", "vulnerability_name"]


def kev_catalog_changes(catalog: DataFrame) -> DataFrame:
    """Ids added to, removed from or changed in each complete snapshot since the one before it.

    The first snapshot is compared with an empty catalogue. Of entries with one id in a snapshot the last
    counts. ``changed_fields`` names what differs, in ascending order; null and empty text differ.
    """
    # a row for each release
    releases = valid_snapshots(catalog).groupBy("snapshot_id").agg(F.max("catalogVersion").alias("catalog_version"))
    following = releases.select("snapshot_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id")).alias("next_id"))
    entry = F.struct("pos", *COMPARED)
    sides = F.array(F.struct(F.col("snapshot_id").alias("release"), entry.alias("now"), F.lit(None).alias("before")),
                    F.struct(F.col("next_id").alias("release"), F.lit(None).alias("now"), entry.alias("before")))
    entries = kev_entries(catalog).where(~blank(F.col("cve_id"))).join(following, "snapshot_id")
    compared = (entries.select("cve_id", F.inline(sides)).where("release IS NOT NULL")
                .groupBy("release", "cve_id").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"now.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in COMPARED)))
    change = F.when(F.col("before").isNull(), ADDED).when(F.col("now").isNull(), REMOVED).otherwise(CHANGED)
    fields = F.when(change == CHANGED, differing).otherwise(F.array().cast("array<string>"))
    changes = compared.select(F.col("release").alias("snapshot_id"), "cve_id", change.alias("change"),
                              fields.alias("changed_fields")).where((F.col("change") != CHANGED) | (F.size("changed_fields") > 0))
    return changes.join(releases, "snapshot_id").select("snapshot_id", "catalog_version", "cve_id", "change", "changed_fields")

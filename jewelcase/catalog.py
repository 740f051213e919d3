"""The catalog value and its versioned store.

A :class:`Catalog` holds the three tables as DataFrames. Jobs never change a
catalog in place: a change returns a new catalog, and :class:`CatalogStore`
publishes it as a new version. A version becomes visible only when its
manifest is written, after all three tables are complete, so a reader never
sees a half-written catalog and a failed job leaves the previous version as
the current one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jewelcase import schema as S
from jewelcase.sources import tables

TABLES = ("cd", "disc", "track")
LISTING_VIEW = "cd_with_disccnt"


@dataclass(frozen=True)
class Catalog:
    cd: DataFrame
    disc: DataFrame
    track: DataFrame

    @classmethod
    def from_export(cls, spark: SparkSession, base_dir: str) -> "Catalog":
        """The catalog exported by the previous store (legacy_* tables)."""
        return cls(
            tables.read_legacy_cd(spark, base_dir),
            tables.read_legacy_disc(spark, base_dir),
            tables.read_legacy_track(spark, base_dir),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Catalog":
        """A catalog with the three tables and no rows."""
        return cls(
            spark.createDataFrame([], S.CD),
            spark.createDataFrame([], S.DISC),
            spark.createDataFrame([], S.TRACK),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **changed: DataFrame) -> "Catalog":
        parts = {name: changed.get(name, self.table(name)) for name in TABLES}
        return Catalog(**parts)


class CatalogStore:
    """Versions of a catalog under one root folder.

    Layout: ``<root>/v<seq>/<table>`` holds the Parquet data of a version and
    ``<root>/_manifests/v<seq>`` a one-row manifest naming the folders of
    each table. A version reuses an unchanged table of an earlier version by
    naming its folders instead of copying them, and an append adds one
    folder of new rows to the previous list.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict | None = None

    @property
    def _manifests(self) -> str:
        return f"{self.root}/_manifests"

    def _manifest_rows(self, stream: str | None = None):
        """The newest manifest, or the newest without any batch of a stream."""
        try:
            df = self.spark.read.schema(_MANIFEST).option("recursiveFileLookup", "true").json(self._manifests)
            if stream is not None:
                df = df.where(F.coalesce(F.col("batches")[stream], F.lit(-1)) < 0)
            # One small row per version: metadata, not data.
            return df.orderBy(F.col("seq").desc()).limit(1).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise

    def current(self, refresh: bool = False) -> dict | None:
        """The newest manifest.

        The manifest this object last read or published is remembered; a
        manifest file is written only if its sequence number is still free
        (``errorifexists``), so a second writer cannot publish over it. Pass
        ``refresh`` to see versions other writers published since.
        """
        if self._known is None or refresh:
            rows = self._manifest_rows()
            self._known = rows[0].asDict() if rows else None
        return self._known

    def read(self, refresh: bool = True) -> Catalog:
        """The newest complete version, including other writers' versions.

        ``refresh=False`` reuses the manifest this object last read or
        published, for a read right after its own publish.
        """
        manifest = self.current(refresh=refresh)
        if manifest is None:
            raise FileNotFoundError(f"no catalog version under {self.root}")
        return self.read_manifest(manifest)

    def read_manifest(self, manifest: dict) -> Catalog:
        reader = self.spark.read
        return Catalog(
            reader.schema(S.CD).parquet(*manifest["cd"]),
            reader.schema(S.DISC).parquet(*manifest["disc"]),
            reader.schema(S.TRACK).parquet(*manifest["track"]),
        )

    def publish(
        self,
        catalog: Catalog | None = None,
        keep: tuple[str, ...] = (),
        paths: dict[str, str | list[str]] | None = None,
        append: dict[str, str] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> dict:
        """Write the next version and make it current.

        Per table, in this order of precedence: ``paths`` names folders the
        caller already wrote (any Parquet folders whose files hold the
        table's columns); ``append`` names one folder of new rows added to
        the current version's folders; ``keep`` takes the current version's
        folders unchanged; otherwise the table is written from ``catalog``.
        ``batch`` names the stream and the batch the version belongs to. Every
        later version keeps the last batch of every stream, so a replayed
        batch can tell it was already applied whoever published since.
        """
        previous = self.current()
        seq = 0 if previous is None else previous["seq"] + 1
        version_dir = f"{self.root}/v{seq:06d}"
        given = paths or {}
        added = append or {}
        chosen = {}
        for name in TABLES:
            if name in given:
                value = given[name]
                chosen[name] = [value] if isinstance(value, str) else list(value)
            elif name in added and previous is not None:
                chosen[name] = list(previous[name]) + [added[name]]
            elif name in keep and previous is not None:
                chosen[name] = list(previous[name])
            else:
                path = f"{version_dir}/{name}"
                key = "asin" if name == "cd" else "cd_asin"
                # Sorted files let a point lookup by ASIN skip row groups.
                catalog.table(name).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
                chosen[name] = [path]
        batches = dict((previous or {}).get("batches") or {})
        if batch is not None:
            batches[batch[0]] = batch[1]
        manifest = {"seq": seq, "batches": batches, **chosen}
        self.spark.createDataFrame([manifest], _MANIFEST).coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self._manifests}/v{seq:06d}")
        self._known = manifest
        return manifest

    def has_applied(self, stream: str, batch_id: int) -> bool:
        """Whether a version with this batch of the stream, or a later one, was published."""
        current = self.current(refresh=True) or {}
        return (current.get("batches") or {}).get(stream, -1) >= batch_id

    def appended_folders(self, prefix: str) -> list[str]:
        """The folders under ``prefix`` that some version took CDs from, whatever was published since."""
        manifests = self.spark.read.schema(_MANIFEST).option("recursiveFileLookup", "true").json(self._manifests)
        folders = manifests.select(F.explode("cd").alias("path")).where(F.col("path").startswith(prefix)).distinct()
        # One short path per load: metadata, not data.
        return sorted(row.path for row in folders.collect())

    def before_stream(self, stream: str) -> Catalog:
        """The last version before the first batch of a stream."""
        return self.read_manifest(self._manifest_rows(stream)[0].asDict())

    def adopt(self, paths: dict[str, str]) -> dict:
        """Make existing table folders the first version, without copying."""
        return self.publish(paths=paths)

    @classmethod
    def from_export(cls, spark: SparkSession, base_dir: str, root: str) -> "CatalogStore":
        """A store whose first version is the exported legacy_* tables; an existing one stays as it is."""
        store = cls(spark, root)
        if store.current(refresh=True) is not None:
            return store
        store.adopt(
            {
                "cd": tables.table_path(base_dir, "legacy_cd"),
                "disc": tables.table_path(base_dir, "legacy_disc"),
                "track": tables.table_path(base_dir, "legacy_track"),
            }
        )
        return store


_MANIFEST = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batches", T.MapType(T.StringType(), T.LongType())),
        T.StructField("cd", T.ArrayType(T.StringType())),
        T.StructField("disc", T.ArrayType(T.StringType())),
        T.StructField("track", T.ArrayType(T.StringType())),
    ]
)


def register_views(spark: SparkSession, catalog: Catalog) -> list[str]:
    """Create the tables as temporary views, plus the listing view.

    The listing view is every CD with its number of stored discs; a CD with
    no disc row is not in it.
    """
    from jewelcase.operators.reports import cd_with_disc_count

    catalog.cd.createOrReplaceTempView("cd")
    catalog.disc.createOrReplaceTempView("disc")
    catalog.track.createOrReplaceTempView("track")
    cd_with_disc_count(catalog).createOrReplaceTempView(LISTING_VIEW)
    return [LISTING_VIEW, *TABLES]


def created_views(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Register the catalog (see :func:`register_views`) and list the objects.

    One row per object: name, kind and its number of rows.
    """
    from functools import reduce

    names = register_views(spark, catalog)
    kinds = {LISTING_VIEW: "view"}
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("name"), F.lit(kinds.get(name, "table")).alias("kind"), "rows"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def drop_views(spark: SparkSession) -> DataFrame:
    """Drop the listing view, then the track, disc and cd tables.

    Dependents go first, as the catalog's own teardown does. Returns one row
    per object: its place in the order, name, kind, whether it existed and
    how many rows it held when dropped (read before the drop).
    """
    from functools import reduce

    order = [(LISTING_VIEW, "view"), ("track", "table"), ("disc", "table"), ("cd", "table")]
    sizes = {}
    for name, _ in order:
        if spark.catalog.tableExists(name):
            sizes[name] = spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
    rows = []
    for step, (name, kind) in enumerate(order, start=1):
        existed = bool(spark.catalog.dropTempView(name))
        counted = sizes.get(name)
        if counted is None:
            counted = spark.createDataFrame([(None,)], "rows bigint")
        rows.append(
            counted.select(
                F.lit(step).alias("step"),
                F.lit(name).alias("name"),
                F.lit(kind).alias("kind"),
                F.lit(existed).alias("dropped"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return reduce(DataFrame.unionByName, rows)

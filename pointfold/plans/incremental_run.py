"""Incremental clustering that checkpoints its state to a directory after every chunk."""

from copy import copy
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.bounded import create_local_df
from pointfold.models import RETAINED, SIDE, Summaries, Tiers
from pointfold.operators.adaptive import route_adaptively
from pointfold.operators.compaction import (
    MOVE_SCHEMA,
    Compaction,
    compact,
    resolve_moves,
    label_archived_clusters,
)
from pointfold.operators.incremental import (
    Settings,
    initialize_tiers,
    recluster_retained,
)
from pointfold.operators.label_changes import (
    new_and_rescued_changes,
    relabelled_member_changes,
)
from pointfold.operators.merging import final_labels
from pointfold.operators.placements import latest_placements
from pointfold.operators.routing import (
    PENDING,
    SETTLED,
    TOTALS,
    merge_partial_totals,
    route_with_partial_totals,
)
from pointfold.operators.scoring import route
from pointfold.operators.statistics import summarize_routed
from pointfold.sources.chunks import Chunks, stage_table, stage_text
from pointfold.sources.journal import Journal
from pointfold.sources.model_store import SUMMARY_SCHEMA
from pointfold.sources.report_csv import REPORT_COLUMNS, REPORT_SCHEMA
from pointfold.sources.saved_state import save_state
from pointfold.sources.tables import Tables
from pointfold.storage import Outputs, materialize, temporary_path

# A point arrives in chunk `round_id` and is placed in chunk `placed_in`. Only retained points keep their vectors.
_PLACEMENT_SCHEMA = "round_id int, placed_in int, point_id long, tier string, cluster_id long, features array<double>"
_REPORT_SCHEMA = f"{REPORT_SCHEMA}, points_seen long, n_retired long, n_archived long, file_name string, n_rejected long"


class ChangedInputError(ValueError):
    """Raised when an already processed chunk is replayed with different points."""


@dataclass
class _Progress:
    """Progress counters and the parts that store the retained pool. Ids below `next_side_id` are never reused."""

    round_id: int = 0
    n_retained: int = 0
    n_retired: int = 0
    n_archived: int = 0
    next_side_id: int = 0
    pool_parts: list[str] = field(default_factory=list)
    adopted_parts: list[str] = field(default_factory=list)


@dataclass
class _State:
    """State carried between chunks. `appended` lists the parts the current chunk added to the run's tables."""

    tiers: Tiers
    progress: _Progress
    appended: list[str] = field(default_factory=list)


class IncrementalRun:
    """Start or resume the clustering run stored at `path`.

    Each chunk appends partitions to Parquet tables. Settled points are never rewritten, so the cost
    of a chunk is independent of the number of earlier chunks. A chunk takes effect once its journal
    record is committed. Replayed chunks are detected by content and skipped, so an interrupted job
    can be resumed by rerunning it; replaying a chunk with different points raises `ChangedInputError`.
    Labels can be read between chunks, or for any earlier round with `as_of`.

    `compaction` is persisted with the run and applies until it is overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings,
        compaction: Compaction | None = None,
    ):
        self.settings = settings
        self.spark = spark
        self._journal = Journal(spark, path)
        record = self._journal.latest or {
            "settings": asdict(settings),
            "compaction": None,
        }
        if record["settings"] != asdict(settings):
            raise ValueError(
                f"the run at {path} was started with other settings: {record['settings']}"
            )
        self.compaction = compaction or (
            record["compaction"] and Compaction(**record["compaction"])
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing run at `path` with its original settings."""
        record = Journal(spark, path).latest
        if record is None:
            raise FileNotFoundError(f"no chunk has been clustered at {path}")
        return cls(spark, path, Settings.from_record(record["settings"]))

    def as_of(self, round_id: int) -> Self:
        """Return a snapshot for reading the run as of the end of `round_id`. Later partitions are not scanned."""
        return self.at_version(self._last_step(round_id))

    def at_version(self, version: int) -> Self:
        """Return a snapshot for reading the run as of `version`."""
        if not 0 <= version <= self.version:
            raise ValueError(
                f"the run at {self.path} has the versions 0 to {self.version}, not {version}"
            )
        snapshot = copy(self)
        snapshot._journal = Journal(self.spark, self.path, version)
        return snapshot

    @property
    def version(self) -> int:
        """The number of commits. Unlike the round, it also increases with a chunk of late-arriving points."""
        return self._journal.version

    @property
    def path(self) -> str:
        return self._journal.path

    @property
    def started(self) -> bool:
        return self._journal.latest is not None

    @property
    def tiers(self) -> Tiers:
        """The current summaries of the main and side clusters."""
        return self._load().tiers

    def has_reached(self, round_no: int) -> bool:
        """Return whether round `round_no` or a later one has been processed."""
        return (
            self.started
            and self._journal.latest["delivery"] >= 0
            and round_no <= self._load().progress.round_id
        )

    def adopt(self, tables: Tables) -> None:
        """Initialize from another run's exported tables. No-op if this run has already started."""
        if self.started:
            return
        state = self._load()
        pool = tables.marked("retained_points")
        archived = tables.archived()
        state.tiers, progress = tables.tiers(), state.progress
        progress.n_retained, progress.n_retired = pool.selectExpr(
            "count_if(NOT retired)", "count_if(retired)"
        ).first()
        totals = archived.selectExpr(
            "zeroifnull(sum(n))", "zeroifnull(max(cluster_id) + 1)"
        )
        progress.n_archived, progress.next_side_id = totals.first()
        if progress.n_archived:
            state.appended.append(self._journal.write("archive", archived))

        clustered = latest_placements(tables["placements"]).filter(
            F.col("tier") != RETAINED
        )
        clustered = clustered.selectExpr("*", "0 AS round_id", f"'{SETTLED}' AS kind")
        kind_expr = f"IF(retired, '{SETTLED}', '{PENDING}') AS kind"
        retained = pool.selectExpr(
            "point_id",
            "features",
            f"'{RETAINED}' AS tier",
            "came_in AS round_id",
            kind_expr,
        )
        parts = self._log(
            state, clustered.unionByName(retained, allowMissingColumns=True)
        )
        progress.adopted_parts = list(parts.values())
        self._journal.commit(self._record(state))

    def start_from(self, tiers: Tiers) -> None:
        """Initialize from cluster summaries, without their points. No-op if this run has already started."""
        if not self.started:
            self._journal.commit(self._record(_State(tiers, _Progress())))

    def adopted_ids(self) -> DataFrame:
        """Return the `point_id` of every point imported by `adopt`."""
        return self._journal.read(self._load().progress.adopted_parts, "point_id long")

    def without_adopted(self, points: DataFrame) -> DataFrame:
        """Filter out points imported by `adopt`. Their ids are stored once and are not shuffled for a small chunk."""
        adopted = self.adopted_ids()
        return points.join(
            adopted.join(points.select("point_id"), "point_id", "left_semi"),
            "point_id",
            "left_anti",
        )

    def add_table(self, points: DataFrame) -> None:
        """Process a point table as one chunk per `round_no`, in ascending order."""
        with temporary_path(self.spark, "chunks") as staging_path:
            self._add_rounds(stage_table(points, staging_path))

    def add_chunk(self, points: DataFrame, round_no: int) -> None:
        """Process a single chunk like `add_table`, also accepting late-arriving points for the latest round.

        Late points are matched against the clusters as of the end of that round, and its report row is updated.
        """
        with temporary_path(self.spark, "chunks") as staging_path:
            chunks = stage_table(
                points.withColumn("round_no", F.lit(round_no)), staging_path
            )
            if not (
                chunks.ids
                and self.started
                and self._journal.latest["item"] == str(round_no)
            ):
                self._add_rounds(chunks)
            elif self._journal.latest["signature"] != chunks.signatures[round_no]:
                self._add_round(chunks, round_no)

    def add_text(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Process a line table like `add_table`, with one chunk per file that has valid lines, in name order.

        `batch_id` numbers successive inputs, such as micro-batches, each with its own set of files.
        """
        processed = self._journal.items_done(batch_id)
        with temporary_path(self.spark, "chunks") as staging_path:
            chunks, files = stage_text(
                lines,
                self.settings.dimension,
                staging_path,
                self.settings.adaptive,
                skip=processed,
            )
            if changed := [
                file.file_name for file in files if file.file_name in processed
            ]:
                raise ChangedInputError(
                    f"{changed[0]} has changed since the run at {self.path} clustered it:"
                    " put new points into a new file, or start a new run"
                )
            for chunk_id, file in zip(chunks.ids, files):
                state = self._advance(
                    chunks[chunk_id],
                    self._load().progress.round_id + 1,
                    order="position",
                )
                report = _build_report_row(state) | {
                    "file_name": file.file_name,
                    "n_rejected": file.n_rejected,
                }
                self._journal.commit(
                    self._record(state, report),
                    batch_id,
                    file.file_name,
                    file.signature,
                )

    def labels(self, after: int | None = None) -> DataFrame:
        """Return the label each point would have if the run ended now, without modifying the run.

        Columns: round_id (the chunk it arrived in), point_id, tier, tier_cluster, cluster_id, outcome.
        `after` excludes points that arrived in or before that round and prunes those rounds' partitions.
        """
        placements = self._standing(
            self._load(), 0 if after is None else self._last_step(after)
        )
        return self._label(
            placements
            if after is None
            else placements.filter(F.col("round_id") > after)
        )

    def classify(self, points: DataFrame) -> DataFrame:
        """Label valid points with the cluster that would currently accept them, or -1, without adding them.

        Adds `tier`, `tier_cluster`, `cluster_id` and `outcome` as in `labels`. The points are not shuffled.
        """
        unlabelled = points.drop("tier", "tier_cluster", "cluster_id", "outcome")
        return final_labels(
            route(unlabelled, self.tiers, self.settings.gate),
            self.tiers,
            self.settings.gate,
        )

    def changes(self, since: int) -> DataFrame:
        """Return the changes to `labels` after version `since`. If `since` is 0, all points are new.

        Columns: round_id and point_id (the composite key); change (new, rescued or relabelled);
        old_label (null if new); cluster_id. Only side-cluster rows are needed from earlier partitions.
        """
        snapshot = self.at_version(since)
        recent_changes = new_and_rescued_changes(
            self._label(self._standing(self._load(), since)), snapshot.retained()
        )
        if since in (0, self.version):
            return recent_changes
        members = (
            snapshot._settled()
            .filter(F.col("tier") == SIDE)
            .withColumn("side_id", F.col("cluster_id"))
        )
        sizes = members.groupBy("side_id", "tier", "cluster_id").agg(
            F.count("*").alias("n")
        )
        clusters = materialize(sizes, "side-clusters")
        old_labels, new_labels = (
            run._label(run._moved(clusters)) for run in (snapshot, self)
        )
        return recent_changes.union(
            relabelled_member_changes(members, old_labels, new_labels)
        )

    def retained(self) -> DataFrame:
        """Return (round_id, point_id, features) for the retained points that may still join a cluster."""
        return self._pool(self._load())

    def archived(self) -> DataFrame:
        """Return the summaries of the side clusters archived by compaction."""
        return self._journal.table("archive", SUMMARY_SCHEMA)

    def report(self) -> DataFrame:
        """Return one row per round with the resulting tier sizes, `points_seen`, `n_retired` and `n_archived`.

        Chunks read from text also report `file_name` and the invalid line count, `n_rejected`.
        """
        commits = self._journal.history(f"report struct<{_REPORT_SCHEMA}>").filter(
            "report IS NOT NULL"
        )
        return (
            commits.groupBy("report.round_id")
            .agg(F.max_by("report", "version").alias("last"))
            .select("last.*")
        )

    def export(self, output_dir: str | None) -> Tables:
        """Export the run as the input tables of the saved-run jobs, overwriting any previous export.

        A point has a row for the chunk it arrived in and one for the chunk in which it left the pool.
        The exported tables identify points by id alone, so ids should be unique across chunks.
        A compacted run also exports the `MARKER_COLUMNS` that flag archived clusters and retired points.
        """
        state = self._load()
        placements = self._standing(state)
        is_retained = F.col("tier") == RETAINED
        ever_retained = placements.filter(
            is_retained | (F.col("placed_in") > F.col("round_id"))
        )
        arrivals = ever_retained.selectExpr(
            "point_id", "round_id AS round_no", f"'{RETAINED}' AS tier"
        )
        clustered = placements.filter(~is_retained).selectExpr(
            "point_id", "placed_in AS round_no", "tier", "cluster_id"
        )
        placement_log = clustered.unionByName(arrivals, allowMissingColumns=True)
        summaries = state.tiers.to_frame(self.spark).selectExpr(
            "*", "false AS archived"
        )
        summaries = summaries.union(self.archived().selectExpr("*", "true"))
        pool = placements.filter(is_retained).selectExpr(
            "*", f"kind = '{SETTLED}' AS retired", "round_id AS came_in"
        )
        is_compacted = bool(
            self.compaction or state.progress.n_archived or state.progress.n_retired
        )
        return save_state(
            Outputs(self.spark, output_dir),
            summaries,
            placement_log,
            pool,
            marked=is_compacted,
        )

    def _add_rounds(self, chunks: Chunks) -> None:
        replayed = [round_no for round_no in chunks.ids if self.has_reached(round_no)]
        processed = self._journal.items_done(0) if replayed else {}
        if changed := [
            chunk_id
            for chunk_id in replayed
            if processed.get(str(chunk_id)) != chunks.signatures[chunk_id]
        ]:
            raise ChangedInputError(
                f"the run at {self.path} is past round {changed[0]}, which now has other points:"
                " give new points a later round_no, or start a new run"
            )
        for round_no in chunks.ids[len(replayed) :]:
            self._add_round(chunks, round_no)

    def _add_round(self, chunks: Chunks, round_no: int) -> None:
        state = self._advance(chunks[round_no], round_no, order="point_id")
        self._journal.commit(
            self._record(state, _build_report_row(state)),
            0,
            round_no,
            chunks.signatures[round_no],
        )

    def _advance(self, chunk: DataFrame, round_id: int, order: str) -> _State:
        """Process a chunk and return the state to commit. `order` is the sort column for adaptive routing."""
        state, settings = self._load(), self.settings
        state.progress.round_id = round_id
        if not self.started:
            state.tiers, state.progress.n_retained, placements = initialize_tiers(
                chunk, settings
            )
            self._log_arrivals(state, placements)
        else:
            delta, n_retained = (
                self._follow(state, chunk, order)
                if settings.adaptive
                else self._route(state, chunk)
            )
            state.tiers += delta
            state.progress.n_retained += n_retained
            if settings.regroup_due(state.progress.n_retained, state.tiers):
                self._regroup(state)
        if self.compaction:
            self._retire(
                state, F.col("round_id") <= round_id - self.compaction.patience
            )
            self._compact(state)
        return state

    def _route(self, state: _State, chunk: DataFrame) -> tuple[Tiers, int]:
        parts = self._log_arrivals(
            state, route_with_partial_totals(chunk, state.tiers, self.settings.gate)
        )
        totals = self._journal.read([parts[TOTALS]] if parts else [], _PLACEMENT_SCHEMA)
        return merge_partial_totals(totals, state.tiers, self.settings.gate)

    def _follow(self, state: _State, chunk: DataFrame, order: str) -> tuple[Tiers, int]:
        placements, delta = route_adaptively(
            chunk, state.tiers, [order], self.settings.gate
        )
        self._log_arrivals(state, placements)
        return delta, chunk.count() - delta.n_points

    def _regroup(self, state: _State) -> None:
        side, placements = recluster_retained(
            self._pool(state),
            state.tiers.side,
            self.settings,
            state.progress.next_side_id,
        )
        state.progress.n_retained -= side.n_points - state.tiers.side.n_points
        state.tiers = Tiers(state.tiers.main, side)
        self._log_pool(state, placements)

    def _retire(self, state: _State, is_expired: Column) -> None:
        """Route expired retained points against all clusters one last time, settling unmatched ones as outliers."""
        pool = self._pool(state)
        if pool.filter(is_expired).isEmpty():
            return
        expired = route(
            pool.filter(is_expired), state.tiers, self.settings.gate
        ).withColumn("kind", F.lit(SETTLED))
        pending = pool.filter(~is_expired).withColumns(
            {"tier": F.lit(RETAINED), "kind": F.lit(PENDING)}
        )
        delta, n_outliers = summarize_routed(expired, self.settings.dimension)
        self._log_pool(state, expired.unionByName(pending, allowMissingColumns=True))
        state.tiers += delta
        state.progress.n_retained -= delta.n_points + n_outliers
        state.progress.n_retired += n_outliers

    def _compact(self, state: _State) -> None:
        state.progress.next_side_id = max(
            state.progress.next_side_id, state.tiers.side.next_id
        )
        state.tiers, moves, archived = compact(
            state.tiers, self.compaction, self.settings.gate
        )
        state.progress.n_archived += archived.n_points
        if moves:
            state.appended.append(
                self._journal.write(
                    "moves", create_local_df(self.spark, moves, MOVE_SCHEMA)
                )
            )
        if len(archived):
            archived_tiers = Tiers(Summaries.empty(archived.dimension), archived)
            state.appended.append(
                self._journal.write("archive", archived_tiers.to_frame(self.spark))
            )

    def _log_arrivals(self, state: _State, placements: DataFrame) -> dict[str, str]:
        return self._log(
            state, placements.withColumn("round_id", F.lit(state.progress.round_id))
        )

    def _log_pool(self, state: _State, placements: DataFrame) -> None:
        """Write a new placement for every retained point, replacing the previous pool."""
        state.progress.pool_parts = []
        self._log(state, placements)

    def _log(self, state: _State, placements: DataFrame) -> dict[str, str]:
        """Write placements in one pass, with the pool in separate files, and return the parts by kind."""
        kind_expr = (
            "kind"
            if "kind" in placements.columns
            else f"IF(tier = '{RETAINED}', '{PENDING}', '{SETTLED}')"
        )
        rows = placements.selectExpr(
            "round_id",
            f"{state.progress.round_id} AS placed_in",
            "point_id",
            "tier",
            "cluster_id",
            f"IF(tier = '{RETAINED}' OR {kind_expr} = '{TOTALS}', features, NULL) AS features",
            f"{kind_expr} AS kind",
        )
        parts = self._journal.write_split("placements", rows, "kind")
        if SETTLED in parts:
            state.appended.append(parts[SETTLED])
        if PENDING in parts:
            state.progress.pool_parts.append(parts[PENDING])
        return parts

    def _pool(self, state: _State) -> DataFrame:
        return self._journal.read(
            state.progress.pool_parts,
            "round_id int, point_id long, features array<double>",
        )

    def _standing(self, state: _State, after_version: int = 0) -> DataFrame:
        """Return the current placement of each point, with its `kind`."""
        pool = self._journal.read(state.progress.pool_parts, _PLACEMENT_SCHEMA)
        return self._moved(self._settled(after_version)).unionByName(
            pool.withColumn("kind", F.lit(PENDING))
        )

    def _settled(self, after_version: int = 0) -> DataFrame:
        """Return the settled placements as originally written, without applying later compaction moves."""
        return self._journal.table(
            "placements", f"{_PLACEMENT_SCHEMA}, kind string", after_version
        )

    def _moved(self, placements: DataFrame) -> DataFrame:
        if not self._journal.appended("moves"):
            return placements
        return resolve_moves(placements, self._journal.table("moves", MOVE_SCHEMA))

    def _label(self, placements: DataFrame) -> DataFrame:
        state = self._load()
        labels = final_labels(
            placements.drop("placed_in", "features", "kind"),
            state.tiers,
            self.settings.gate,
        )
        return (
            label_archived_clusters(labels, state.tiers)
            if state.progress.n_archived
            else labels
        )

    def _last_step(self, round_id: int) -> int:
        """Return the latest version that includes no round after `round_id`."""
        commits = self._journal.history("report struct<round_id int>")
        return (
            commits.filter(f"report IS NULL OR report.round_id <= {round_id}")
            .agg(F.max("version"))
            .first()[0]
            or 0
        )

    def _load(self) -> _State:
        record = self._journal.latest or {"tiers": [], "progress": {}}
        progress = _Progress(**record["progress"])
        progress.pool_parts = list(progress.pool_parts)
        return _State(
            Tiers.from_rows(record["tiers"], self.settings.dimension), progress
        )

    def _record(self, state: _State, report: dict | None = None) -> dict:
        return {
            "settings": asdict(self.settings),
            "compaction": self.compaction and asdict(self.compaction),
            "tiers": state.tiers.to_rows(),
            "progress": asdict(state.progress),
            "appended": state.appended,
            "report": report,
        }


def _build_report_row(state: _State) -> dict[str, int]:
    """Build the report row for a chunk, excluding the source file columns."""
    main = state.tiers.main
    side = state.tiers.side
    progress = state.progress
    points_seen = (
        state.tiers.n_points
        + progress.n_retained
        + progress.n_retired
        + progress.n_archived
    )
    report_values = (
        progress.round_id,
        len(main),
        main.n_points,
        len(side),
        side.n_points,
        progress.n_retained,
    )
    compaction_counts = {
        "n_retired": progress.n_retired,
        "n_archived": progress.n_archived,
    }
    return dict(
        zip(REPORT_COLUMNS, report_values), points_seen=points_seen, **compaction_counts
    )

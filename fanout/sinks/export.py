"""Fan-out export: one partitioned CSV dataset per key slug, written in one pass.

Layout::

    ROOT/<slug>/<key>=<value>/<col>=<value>/part-*.csv
    ROOT/<slug>/_SUCCESS

Each run writes every row once, to a staging folder beside ROOT, partitioned
by (slug, *partition_by). It then checks the slugs from the staging listing and
publishes each slug directory by rename: the previous ``ROOT/<slug>`` is moved
to a retired folder beside ROOT and the staged one takes its place. A rerun
therefore replaces exactly the slugs present in its input, whole, and keeps
every other slug. A reader of ``ROOT/*`` never sees a slug that mixes two runs.
A run that stops with an error removes its staging folder; one killed outright
leaves it beside ROOT, where readers never look. Every change of a slug is on
record (:mod:`fanout.sinks.run_record`) from before its old copy moves aside. Until
the new one is complete, the library's readers use the old copy; after a stop,
``repair`` or the next run makes that copy live again, and ``undo_last_run``
withdraws a whole run.

Renames are atomic on HDFS and local disks. Object stores rename by copying,
so there a reader may see a slug directory while it is being copied.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fanout.functions.slug import python_slug_problem, slug
from fanout.session import run_id as new_run_id
from fanout.sinks.csv import CsvDialect, dialect as resolve_dialect, write_csv
from fanout.sinks.hadoop_fs import Fs, partition_value
from fanout.sinks.run_record import CREATED, REMOVED, REPLACED, Change, put_back, recover, side_dir

SLUG_COLUMN = "fanout_slug"
SUCCESS_MARKER = "_SUCCESS"
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


class UnsafeSlugError(ValueError):
    """Some key values cannot be published: their slugs are unsafe or collide."""

    def __init__(self, problems: list[tuple[str | None, list[str | None], str]]):
        self.problems = problems
        lines = [f"slug {s!r} (keys {keys!r}): {why}" for s, keys, why in problems]
        super().__init__("refusing to publish; " + "; ".join(lines))


@dataclass
class ExportResult:
    """What one export run did: its slugs, those it removed, the rows it wrote, and slugs it repaired."""

    root: str
    run_id: str
    published: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    restored: list[str] = field(default_factory=list)
    rows_written: int = 0


def check_staged(fs: Fs, staging: str, key: str) -> dict[str, str]:
    """Map each safe slug to its staged directory, or raise for unsafe ones.

    One glob lists every (slug, key) directory pair of the staging output.
    """
    keys_by_slug: dict[str, list[str | None]] = {}
    for path in fs.glob_dirs(f"{staging}/{SLUG_COLUMN}=*/{key}=*"):
        slug_dir, key_dir = path.rstrip("/").split("/")[-2:]
        keys_by_slug.setdefault(slug_dir, []).append(partition_value(key_dir, key))
    problems: list[tuple[str | None, list[str | None], str]] = []
    staged: dict[str, str] = {}
    for name, keys in sorted(keys_by_slug.items()):
        value = partition_value(name, SLUG_COLUMN)
        problem = python_slug_problem(value)
        if problem is None and any(k is None for k in keys):
            problem = "null"
        if problem is None and len(keys) > 1:
            problem = "collision"
        if problem is not None:
            problems.append((value, keys, problem))
        else:
            staged[value] = name
    if problems:
        raise UnsafeSlugError(problems)
    return staged


def export_by_key(df: DataFrame, root: str, key: str, partition_by: Sequence[str],
                  dialect: str | CsvDialect = "plain", work_dir: str | None = None,
                  max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
                  on_published: Callable[[str], None] | None = None,
                  publish_threads: int = 8, rebalance_partitions: int | None = None,
                  on_staged: Callable[[str], None] | None = None, owns: Collection[str] = ()) -> ExportResult:
    """Export ``df`` to ``ROOT/<slug of key>/`` partitioned by ``partition_by``, in one pass.

    ``key`` must be the first partition column. Rows are never deduplicated,
    validated or sorted. Null, empty, hidden, path-escaping and colliding slugs
    stop the run before anything is published. An empty input writes and
    deletes nothing. ``owns`` names slugs that the run answers for: those without
    a row in the input leave ROOT (their copies are kept like replaced ones). ``on_staged`` is called with the staging folder once the
    write has finished and before anything is checked or published;
    ``on_published`` is called with each slug once it is live.
    Slugs are published by ``publish_threads`` driver threads, since on object
    stores a rename copies; an error stops further publishing and is raised.
    Run one export at a time per ROOT.
    """
    partition_by = list(partition_by)
    if not partition_by or partition_by[0] != key:
        raise ValueError("the key must be the first partition column")
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns not in the table: {missing}")
    if len(df.columns) <= len(partition_by):
        raise ValueError("at least one column must remain in the files")
    spark = df.sparkSession
    fs = Fs(spark, root)
    root = fs.qualify(root)
    work = fs.qualify(work_dir) if work_dir else side_dir(root)
    run = new_run_id()
    result = ExportResult(root=root, run_id=run)
    result.restored = recover(fs, root, work)

    staging = f"{work}/staging/{run}"
    written = Observation(f"fanout-export-{run}")
    staged_df = df.withColumn(SLUG_COLUMN, slug(key))
    try:
        write_csv(staged_df, staging, resolve_dialect(dialect), partition_by=(SLUG_COLUMN, *partition_by),
                  mode="errorifexists", max_records_per_file=max_records_per_file,
                  rebalance_partitions=rebalance_partitions,
                  observation=(written, [F.count(F.lit(1)).alias("rows")]))
        if on_staged is not None:
            on_staged(staging)
        _publish(fs, staging, root, work, run, key, result, on_published, publish_threads, owns)
    finally:
        fs.delete_tree(staging)
    if result.published:
        result.rows_written = int(written.get["rows"])
    return result


def _publish(fs: Fs, staging: str, root: str, work: str, run: str, key: str, result: ExportResult,
             on_published: Callable[[str], None] | None, publish_threads: int, owns: Collection[str]) -> None:
    """Check the staged slugs, then swap each into ROOT (old copy to the retired folder)."""
    staged = check_staged(fs, staging, key)
    if staged:
        fs.mkdirs(root)
    present = set(fs.list_dirs(root))
    removed = sorted(present.intersection(owns).difference(staged))
    if removed or present.intersection(staged):
        fs.mkdirs(f"{work}/retired/{run}")

    def publish(name: str) -> str:
        target = f"{root}/{name}"
        change = Change(work, "open", run, REMOVED if name in removed else REPLACED if name in present else CREATED, name)
        if name in staged:
            fs.touch(f"{staging}/{staged[name]}/{SUCCESS_MARKER}")
        change.begin(fs)
        try:
            if name in present:
                fs.rename(target, change.old_copy)
            if name in staged:
                fs.rename(f"{staging}/{staged[name]}", target)
        except BaseException:  # errors of the file system come as exceptions of the JVM
            put_back(fs, root, change)
            raise
        change.move_to(fs, "runs")
        return name

    with ThreadPoolExecutor(max_workers=max(1, min(publish_threads, len(staged) + len(removed)))) as pool:
        pending = {pool.submit(publish, name) for name in [*sorted(staged), *removed]}
        try:
            for done in as_completed(pending):
                name = done.result()
                (result.removed if name in removed else result.published).append(name)
                if on_published is not None:
                    on_published(name)
        except BaseException:
            for f in pending:
                f.cancel()
            raise
    result.published.sort()
    result.removed.sort()

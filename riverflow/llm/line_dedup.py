"""Cross-document line deduplication using an LSM-style index of line hashes, built on DataFrame operations only.

A sorted run is a Parquet table, bucketed and sorted by hash, that stores each line's document count and the id of
the document that retains it. Each batch is anti-joined (sort-merge) against the existing runs to skip lines whose
outcome it cannot change, and the rest is written as a new run. When a level is full, its runs are compacted into
one run on the next level. Stored runs are never shuffled: they are joined and compacted bucket by bucket.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.columns import (
    ROW_KEY,
    WHITESPACE,
    AliasedFrame,
    ascii_lower,
    row_key,
)
from riverflow.operators.relational import salted_join
from riverflow.runtime import (
    materialise,
    materialise_with_metric,
    new_scratch_path,
    target_partition_count,
)
from riverflow.sources.folders import CommitLog, Folder

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_docs: int = 3,
    n_batches: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across the corpus, and add ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds. Lines are compared by a normalised key: ASCII whitespace is trimmed and A-Z is
    lowercased. If a key has at least ``min_length`` characters and occurs under at least ``min_docs`` ids, its lines
    are removed everywhere except under the largest of those ids. The corpus is loaded into a new :class:`LineIndex`
    in ``n_batches`` batches by descending id; the batch count does not affect the result.

    A null or empty text counts as one empty line and is unchanged. A text with every line removed becomes empty.
    Rows that share an id count as one document, and all are returned. The same goes for null ids, which rank lowest.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark,
        new_scratch_path(spark, "line-runs"),
        min_length=min_length,
        min_docs=min_docs,
    )
    probabilities = [i / n_batches for i in range(n_batches)]
    lines, quantiles = materialise_with_metric(
        _hash_lines(docs, min_length, id_column, text_column),
        "lines",
        F.percentile_approx("doc", probabilities, 100),
    )
    batch_expr = sum(
        ((F.col("doc") >= bound).cast("int") for bound in (quantiles or [])[1:]),
        F.lit(0),
    )
    for batch_id in reversed(range(n_batches)):
        index.add_lines(
            lines.filter(F.coalesce(batch_expr, F.lit(0)) == batch_id), str(batch_id)
        )
    return _remove_lines(docs, lines, index.recurring(), id_column, text_column)


class LineIndex:
    """Incremental index of line hashes, persisted in a folder so that later sessions can add batches.

    Only one writer at a time is supported, and each document must belong to a single batch. Compacted runs stay
    on disk; the latest record in ``_commits`` lists the active ones.

    Args:
        min_length: Minimum key length, in characters, for a line to be eligible for removal.
        min_docs: Minimum number of documents a line must occur in to be removed.
        fan_in: Number of runs on a level that triggers compaction.
        n_buckets: Number of files per run, fixed on the first write. Defaults to one per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        min_length: int = 20,
        min_docs: int = 3,
        fan_in: int = 2,
        n_buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fan_in = fan_in
        self._min_length = min_length
        self._min_docs = min_docs
        self._log = CommitLog(self._folder)
        self._record = self._log.latest()
        if self._record and self._record["rule"] != [min_length, min_docs]:
            raise ValueError(
                f"the index in {path} was built with min_length and min_docs of {self._record['rule']}"
            )
        self._n_buckets = (
            self._record["n_buckets"]
            if self._record
            else n_buckets or target_partition_count(spark)
        )

    @property
    def levels(self) -> list[list[str]]:
        """The names of the runs on each level, newest level first."""
        return [list(runs) for runs in self._record["levels"]] if self._record else []

    def add(
        self,
        docs: DataFrame,
        batch_id: str,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Index the lines of a batch of documents. Idempotent: an already committed ``batch_id`` is skipped."""
        self.add_lines(
            _hash_lines(docs, self._min_length, id_column, text_column), batch_id
        )

    def add_lines(self, lines: DataFrame, batch_id: str) -> None:
        """Like :meth:`add`, for pre-hashed lines with ``doc`` and ``line_hash`` columns."""
        batch_ids = self._record["batches"] if self._record else []
        if batch_id in batch_ids:
            return
        occurrences = lines.select("line_hash", "doc").distinct()
        entries = occurrences.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc").alias("keeper")
        )
        entries = entries.repartition(self._n_buckets, "line_hash")
        levels = self.levels
        for name in itertools.chain(*levels):
            known_duplicates = (
                self._read(name)
                .filter(F.col("n_docs") >= self._min_docs)
                .toDF("known", "known_docs", "kept_by")
            )
            is_redundant = (F.col("line_hash") == F.col("known")) & (
                F.col("keeper") <= F.col("kept_by")
            )
            entries = entries.join(
                known_duplicates.hint("merge"), is_redundant, "left_anti"
            )

        run = self._write(entries)
        for runs in levels:
            runs.append(run)
            if len(runs) < self._fan_in:
                break
            run = self._write(self._merged(runs))
            runs.clear()
        else:
            levels.append([run])
        metadata = {
            "rule": [self._min_length, self._min_docs],
            "n_buckets": self._n_buckets,
        }
        self._record = self._log.commit(
            {**metadata, "levels": levels, "batches": [*batch_ids, batch_id]},
            self._record,
        )

    def recurring(self) -> DataFrame:
        """Return the ``line_hash`` and ``keeper`` id of every line seen in at least ``min_docs`` documents."""
        merged = self._merged(list(itertools.chain(*self.levels)))
        return merged.filter(F.col("n_docs") >= self._min_docs).select(
            "line_hash", "keeper"
        )

    def clean(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Like :func:`dedup_lines`, but deduplicate already indexed documents against all batches added so far."""
        lines = materialise(
            _hash_lines(docs, self._min_length, id_column, text_column), "lines"
        )
        return _remove_lines(docs, lines, self.recurring(), id_column, text_column)

    def _merged(self, run_names: list[str]) -> DataFrame:
        if not run_names:
            return self._spark.range(0).select(
                F.inline(F.lit(None).cast(f"array<struct<{_RUN_SCHEMA}>>"))
            )
        return functools.reduce(self._merge_two, map(self._read, run_names))

    @staticmethod
    def _merge_two(newer: DataFrame, older: DataFrame) -> DataFrame:
        # Avoid union + sum: Spark 4.1 treats a union of bucketed scans as bucketed and aggregates each run separately.
        older = older.toDF("line_hash", "older_docs", "older_keeper").hint("merge")
        return newer.join(older, "line_hash", "full").select(
            "line_hash",
            (F.zeroifnull("n_docs") + F.zeroifnull("older_docs")).alias("n_docs"),
            F.greatest("keeper", "older_keeper").alias("keeper"),
        )

    @contextlib.contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalogue. Dropping the table keeps its files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, entries: DataFrame) -> str:
        with self._table_name() as name:
            writer = entries.write.bucketBy(self._n_buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(name, format="parquet", path=(self._folder / name).path)
        return name

    def _read(self, run_name: str) -> DataFrame:
        location = (
            (self._folder / run_name).path.replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(
    docs: DataFrame, min_length: int, id_column: str, text_column: str
) -> DataFrame:
    """Return the row key, ``doc``, ``line_number`` and 128-bit ``line_hash`` of each line whose key is long enough."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc"),
        F.col(text_column).cast("string").alias("text"),
    )
    # The inline generator stops Spark from recomputing the text hash for every line.
    key_columns = (
        column.alias(name)
        for name, column in row_key(F.col("doc"), F.col("text")).items()
    )
    keyed = texts.select("doc", "text", F.inline(F.array(F.struct(*key_columns))))
    lines = keyed.select(
        *ROW_KEY,
        "doc",
        F.posexplode(_split_lines(F.col("text"))).alias("line_number", "line"),
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    eligible = lines.filter(F.length(stripped) >= min_length)
    return eligible.select(
        *ROW_KEY,
        "doc",
        "line_number",
        F.unhex(F.md5(ascii_lower(stripped))).alias("line_hash"),
    )


def _remove_lines(
    docs: DataFrame,
    lines: DataFrame,
    duplicates: DataFrame,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Rebuild each text without the lines in ``duplicates`` that another document retains."""
    matched = salted_join(lines, materialise(duplicates, "recurring"), ["line_hash"])
    lines_to_drop = matched.filter(~F.col("doc").eqNullSafe(F.col("keeper")))
    drops_by_row = lines_to_drop.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("line_number")).alias("dropped")
    )

    aliased = AliasedFrame(docs)
    text = aliased[text_column].cast("string")
    keyed = aliased.rows.withColumns(row_key(aliased[id_column].cast("long"), text))
    joined = salted_join(keyed, materialise(drops_by_row, "drops"), ROW_KEY, "left")
    joined = joined.withColumn("lines", F.explode(F.array(_split_lines(text))))

    dropped = F.col("dropped")
    n_lines = F.size("lines")
    # Use a boolean mask rather than slicing: inside a lambda, every slice would copy the whole array.
    mask_segments = F.zip_with(
        F.array_prepend(dropped, -1),
        F.array_append(dropped, n_lines),
        lambda prev_idx, next_idx: F.array_append(
            F.array_repeat(F.lit(True), next_idx - prev_idx - 1), False
        ),
    )
    masked_lines = F.zip_with(
        "lines", F.flatten(mask_segments), lambda line, keep: F.when(keep, line)
    )
    cleaned_text = F.when(F.isnull(dropped), text).otherwise(
        F.array_join(masked_lines, "\n")
    )
    n_dropped = F.coalesce(F.array_size(dropped), F.lit(0))
    counts = {"n_lines": n_lines.cast("long"), "n_dropped": n_dropped.cast("long")}
    return aliased.restore(joined, **{text_column: cleaned_text}, **counts)

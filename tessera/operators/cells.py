"""Cell operators over long-form signals.

A cell is ``(kind, customer_id, product_id, signal_id)`` over records whose four fields are all
non-null. Repeated deliveries of a document are exact copies, so they never change which
value a cell resolves to; counts that must see each document once count distinct ``doc_id``.

All reductions are hash aggregates with map-side partial aggregation, so even a cell, pair or
document holding a large share of all rows is combined per input partition before the
shuffle and never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.picks import pick_aggregate, unpack_ts, unpack_value
from tessera.session import ensure_checkpoint_dir

CELL_KEYS = ["kind", "customer_id", "product_id", "signal_id"]
PAIR_KEYS = ["customer_id", "product_id"]


def complete_cells(signals: DataFrame) -> DataFrame:
    """Records that belong to a cell: all four cell fields non-null."""
    return signals.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("signal_id").isNotNull()
    )


def resolve_cells(signals: DataFrame, pick: str = "earliest", with_ts: bool = False) -> DataFrame:
    """One row per cell with the chosen ``signal_value`` (and ``chosen_ts`` with ``with_ts``).

    ``pick``: ``earliest`` (smallest timestamp, nulls last, then smallest value, nulls last),
    ``latest`` (largest timestamp, nulls only when none, then largest value, nulls last) or
    ``any`` (the value of some record, in no defined order, as a plain ``first`` gives).
    Input needs ``kind, customer_id, product_id, signal_id, signal_value`` and ``ts`` unless
    the pick is ``any``.
    """
    cells = complete_cells(signals)
    if pick == "any":
        return cells.groupBy(*CELL_KEYS).agg(F.any_value("signal_value").alias("signal_value"))
    packed = cells.groupBy(*CELL_KEYS).agg(pick_aggregate(pick, F.col("ts"), F.col("signal_value")).alias("_packed"))
    out = [*CELL_KEYS, unpack_value(pick, F.col("_packed")).alias("signal_value")]
    if with_ts:
        out.append(unpack_ts(pick, F.col("_packed")).alias("chosen_ts"))
    return packed.select(*out)


def cell_summary(signals: DataFrame, pick: str = "earliest") -> DataFrame:
    """Resolved cells with ``observations`` (distinct documents) and ``distinct_values``
    (distinct non-null values among them).

    Documents are deduplicated first, so both counts are plain counts over one aggregate of
    ``(cell, value)`` groups instead of two distinct aggregates.
    """
    cells = complete_cells(signals)
    by_value = cells.groupBy(*CELL_KEYS, "signal_value").agg(
        F.count_distinct("doc_id").alias("_docs"),
        pick_aggregate(pick, F.col("ts"), F.col("signal_value")).alias("_packed"),
    )
    reducer = F.min if pick == "earliest" else F.max
    summary = by_value.groupBy(*CELL_KEYS).agg(
        reducer("_packed").alias("_packed"),
        F.sum("_docs").alias("observations"),
        F.count("signal_value").alias("distinct_values"),
    )
    return summary.select(
        *CELL_KEYS,
        unpack_value(pick, F.col("_packed")).alias("signal_value"),
        F.col("observations").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def conflicting_cells(signals: DataFrame) -> DataFrame:
    """Cells whose records carry at least two distinct non-null values: where the pick
    changes the training data. Null values never create a conflict."""
    cells = complete_cells(signals)
    per_value = cells.groupBy(*CELL_KEYS, "signal_value").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    summary = per_value.groupBy(*CELL_KEYS).agg(
        F.count("signal_value").alias("distinct_values"),
        F.min("signal_value").alias("min_value"),
        F.max("signal_value").alias("max_value"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    return summary.where(F.col("distinct_values") >= 2).withColumn(
        "distinct_values", F.col("distinct_values").cast("long")
    )


def dedupe_documents(signals: DataFrame, keys=("kind", "doc_id")) -> DataFrame:
    """One row per document with ``copies``, the number of times it was stored.

    Copies of a document are equal in every column, so grouping by all of them counts the copies.
    """
    others = [c for c in signals.columns if c not in keys]
    return signals.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("copies"))


def distinct_documents(signals: DataFrame) -> DataFrame:
    """One row per ``(kind, doc_id)``; copies are identical so any one is kept."""
    return signals.dropDuplicates(["kind", "doc_id"])


def cell_history(signals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each distinct document of a cell in time order with its predecessor's value.

    ``seq`` numbers documents from 1 by timestamp (nulls last), value (nulls last), then
    ``doc_id``; ``changed`` marks a value that differs from the previous one, two nulls being
    equal.

    A cell's documents are not gathered into one task. Rows are range-partitioned on the cell
    and its order, so a cell with very many documents spans several partitions; numbering
    and predecessors are computed per (partition, cell), and the carry-over between the
    partitions of one cell comes from a summary with one row per (partition, cell): a cell
    has at most one summary row per partition, however many documents it holds. The partitioned
    rows are stored in the checkpoint folder first, so the summary and the rows see the same
    partitions.
    """
    ensure_checkpoint_dir(signals.sparkSession)
    docs = distinct_documents(complete_cells(signals))
    order = [F.col("ts").asc_nulls_last(), F.col("signal_value").asc_nulls_last(), F.col("doc_id").asc()]
    ranged = (
        docs.repartitionByRange(*([partitions] if partitions else []), *[F.col(k).asc() for k in CELL_KEYS], *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_part", *CELL_KEYS).orderBy(*order)
    numbered = ranged.withColumns(
        {"_local_seq": F.row_number().over(local), "_local_prev": F.lag("signal_value").over(local)}
    )
    pieces = numbered.groupBy("_part", *CELL_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"), F.max_by("signal_value", "_local_seq").alias("_last")
    )
    before = Window.partitionBy(*CELL_KEYS).orderBy("_part")
    carried = pieces.select(
        "_part", *CELL_KEYS,
        F.coalesce(F.sum("_rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(before).alias("_carried_prev"),
    )
    joined = numbered.join(carried, ["_part", *CELL_KEYS])
    first_here = F.col("_local_seq") == 1
    return joined.select(
        *CELL_KEYS,
        "doc_id",
        "ts",
        "signal_value",
        (F.col("_local_seq") + F.col("_offset")).cast("int").alias("seq"),
        F.when(first_here, F.col("_carried_prev")).otherwise(F.col("_local_prev")).alias("previous_value"),
    ).withColumn(
        "changed", (F.col("seq") > 1) & ~F.col("signal_value").eqNullSafe(F.col("previous_value"))
    )

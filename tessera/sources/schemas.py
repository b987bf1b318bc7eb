"""Declared schemas of the entity, signal, edge and design collections, and the signal kinds.

Document stores are schemaless, so every read imposes one of these schemas instead of
inferring one. Keys and signal fields are declared non-null; Spark does not enforce that on
read, so every operator still treats them as nullable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


def _field(name: str, data_type: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, data_type, nullable)


# Entity documents (customers, products): the key and the display name.
ENTITY_SCHEMA = T.StructType([_field("_key", T.StringType(), False), _field("name", T.StringType())])

# Every declared entity field, including the store's document id and revision tag.
ENTITY_FULL_SCHEMA = T.StructType(
    [
        _field("_id", T.StringType(), False),
        _field("_key", T.StringType(), False),
        _field("_rev", T.StringType(), False),
        _field("name", T.StringType()),
    ]
)

# Edge documents linking a customer to a product.
EDGE_SCHEMA = T.StructType(
    [
        _field("_key", T.StringType(), False),
        _field("_id", T.StringType(), False),
        _field("_from", T.StringType(), False),
        _field("_to", T.StringType(), False),
        _field("_rev", T.StringType(), False),
        _field("relation", T.StringType()),
        _field("created_at", T.TimestampType(), False),
    ]
)

# The intake log: one row per delivery of a signal document, repeats included.
DELIVERY_SCHEMA = T.StructType(
    [
        _field("document_id", T.StringType(), False),
        _field("kind", T.StringType(), False),
        _field("observed_at", T.TimestampType()),
        _field("arrived_at", T.TimestampType(), False),
    ]
)

# Model-design fetch requests: a row condition over customers and a column condition over
# products, both SQL boolean expressions (null admits everything).
DESIGN_SCHEMA = T.StructType(
    [
        _field("fetch_name", T.StringType(), False),
        _field("design_path", T.StringType(), False),
        _field("row_condition", T.StringType()),
        _field("column_condition", T.StringType()),
    ]
)


@dataclass(frozen=True)
class SignalKind:
    """One long-form signal collection: features, inferences or labels.

    ``listed_ids`` are the signal ids that become matrix columns; records with other ids are
    kept by the audit operators and ignored by the matrix.
    """

    name: str
    table: str
    listed_ids: tuple[int, ...]
    has_window_type: bool = False

    @property
    def id_field(self) -> str:
        return f"{self.name}_id"

    @property
    def value_field(self) -> str:
        return f"{self.name}_value"

    def column_name(self, signal_id: int) -> str:
        return f"{self.name}_{signal_id}"

    def column_names(self, ids: tuple[int, ...] | None = None) -> list[str]:
        return [self.column_name(i) for i in (self.listed_ids if ids is None else ids)]

    def schema(self, metadata: bool = True) -> T.StructType:
        """The declared read schema; ``metadata=False`` keeps only pair, id and value."""
        core = [
            _field("customer_id", T.IntegerType(), False),
            _field("product_id", T.IntegerType(), False),
            _field(self.id_field, T.IntegerType(), False),
            _field(self.value_field, T.IntegerType(), False),
        ]
        if not metadata:
            return T.StructType(core)
        extra = [
            _field("_id", T.StringType(), False),
            _field("record_key", T.StringType(), False),
            _field("quantity", T.StringType()),
        ]
        if self.has_window_type:
            extra.append(_field("window_type", T.StringType(), False))
        extra.append(_field("timestamp", T.TimestampType(), False))
        return T.StructType(extra[:2] + core + extra[2:])


# The three signal kinds and the ids each contributes to the training matrix.
FEATURE = SignalKind("feature", "feature_signals", tuple(range(110, 140)), has_window_type=True)
INFERENCE = SignalKind("inference", "inference_signals", tuple(range(210, 214)))
LABEL = SignalKind("label", "label_signals", (310, 311))
KINDS = (FEATURE, INFERENCE, LABEL)
KIND_BY_NAME = {kind.name: kind for kind in KINDS}

# Label id of the 0/1 purchase outcome.
PURCHASE_LABEL_ID = 310

# Identity columns of the training matrix, ahead of the value columns.
IDENTITY_COLUMNS = ("customer_id", "customer_name", "product_id", "product_name")

# Long-form signal table shared by all kinds after reading.
LONG_SIGNAL_SCHEMA = T.StructType(
    [
        _field("kind", T.StringType(), False),
        _field("doc_id", T.StringType()),
        _field("record_key", T.StringType()),
        _field("customer_id", T.IntegerType()),
        _field("product_id", T.IntegerType()),
        _field("signal_id", T.IntegerType()),
        _field("signal_value", T.IntegerType()),
        _field("quantity", T.StringType()),
        _field("window_type", T.StringType()),
        _field("ts", T.TimestampType()),
    ]
)


def value_columns(kinds=KINDS) -> list[str]:
    """Matrix value columns in matrix order: kinds in order, each kind's listed ids in order."""
    return [name for kind in kinds for name in kind.column_names()]

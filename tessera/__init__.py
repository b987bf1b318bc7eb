"""tessera: assemble machine-learning training matrices from entity and signal tables on Spark.

Entity tables (customers, products) and long-form signal tables (features, inferences,
labels) are read with declared schemas, repeated observations are resolved per cell in a
defined order, cells are pivoted to one wide row per customer-product pair, and the result is
written as Parquet or CSV. Audit, profiling, model and streaming jobs work over the same
tables.

    from tessera import SourceSet, build_session, build_training_matrix

    spark = build_session()
    matrix = build_training_matrix(spark, SourceSet.from_folder("/data/retail"))
"""

from tessera.plans.matrix import build_training_matrix
from tessera.session import build_session
from tessera.sources.catalog import Source, SourceSet

__version__ = "0.1.0"

__all__ = ["Source", "SourceSet", "build_session", "build_training_matrix", "__version__"]

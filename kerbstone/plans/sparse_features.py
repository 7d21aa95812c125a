"""Export the prepared accidents as a sparse binary feature matrix for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.jobs import job
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.operators.sparse_indicators import FeatureDictionary
from kerbstone.plans.extra_columns import ExtraColumns
from kerbstone.plans.places import NameAliases
from kerbstone.plans.preparation import (
    INDICATOR_SOURCES,
    FeatureModel,
    read_raw_accidents,
)
from kerbstone.schema import CODED_COLUMNS, ROW_ORDER, LSOA
from kerbstone.sources.tables import read_stored_table, store
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import run_in_parallel, resolve_output_folder, temporary_folder

FEATURE_COLUMNS = (*INDICATOR_SOURCES, *CODED_COLUMNS, LSOA)


def write_sparse_features(
    accidents_df: DataFrame, aliases: NameAliases, output: VersionedOutput
) -> None:
    """Prepare raw records and publish ``matrix`` and ``dictionary`` together as a new version.

    The wide one-hot table is never built, so no column limit applies.
    """
    spark = accidents_df.sparkSession
    extra_columns = ExtraColumns.of(accidents_df)
    normalized_df = extra_columns.normalize(accidents_df)
    model = FeatureModel.fit(normalized_df, aliases)
    prepared_df = model.distinct_rows(normalized_df, aliases, extra_columns).select(
        ROW_ORDER, *FEATURE_COLUMNS
    )
    with temporary_folder(spark) as temp_folder, output.publish() as version:
        staged_df = store(prepared_df, temp_folder / "rows")
        dictionary = FeatureDictionary.fit(staged_df, FEATURE_COLUMNS, model.lookup)
        run_in_parallel(
            spark,
            lambda: store(
                dictionary.encode(staged_df, FEATURE_COLUMNS), version.folder / "matrix"
            ),
            lambda: store(dictionary.table.frame, version.folder / "dictionary"),
        )


def open_sparse_features(
    output: VersionedOutput,
) -> tuple[DataFrame, FeatureDictionary]:
    """Read the current matrix (``source_ref``, ``features``) and its feature dictionary."""
    folder = output.current().folder
    dictionary = FeatureDictionary(
        materialize_side_table(read_stored_table(folder / "dictionary"))
    )
    return read_stored_table(folder / "matrix"), dictionary


@job
def export_sparse_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the prepared accidents to ``sparse_features`` as a sparse matrix with its dictionary.

    A row has one feature per active indicator, one per coded column label and one for its LSOA.
    Labels are never dropped, merged or renamed, regardless of cardinality. Returns each row's
    feature indices and names, read back from the output, and the ``width`` of the matrix.
    """
    output = VersionedOutput(resolve_output_folder(spark, out_dir) / "sparse_features")
    accidents_df = read_raw_accidents(spark, data_dir)
    write_sparse_features(accidents_df, NameAliases.read(spark, data_dir), output)
    matrix_df, dictionary = open_sparse_features(output)
    return dictionary.with_names(matrix_df, ROW_ORDER).select(
        ROW_ORDER,
        F.array_join(F.col("features").cast("array<string>"), " ").alias("feature_nos"),
        F.array_join("names", "|").alias("feature_names"),
        F.lit(dictionary.width).cast("long").alias("width"),
    )

"""CSV readers for delivered feeds, and the reject report of a permissive load.

Quoted fields may hold line breaks, so files are read with ``multiLine``; such
files cannot be split inside, which is why feeds should arrive as many files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelens.schemas import RAW_SCHEMAS

CORRUPT = "_corrupt_record"
SOURCE_FILE = "_source_file"


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
    )


def read_csv_text(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Each named CSV with its header, every column read as a string."""
    return {name: _reader(spark).csv(path) for name, path in paths.items()}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """One CSV with its header and column types inferred (an extra pass over the file)."""
    return _reader(spark).option("inferSchema", True).csv(path)


def read_csv_permissive(spark: SparkSession, paths: dict[str, str],
                        schemas: dict[str, StructType] | None = None
                        ) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Each named CSV with its declared schema plus ``_corrupt_record`` and ``_source_file``.

    Rows whose fields do not fit the schema keep their raw text in
    ``_corrupt_record``. A table that cannot be read at all is left out and its
    error returned, so one broken delivery does not stop the others. The
    results are cached: Spark only lets the corrupt column be queried on its
    own from a materialised relation.
    """
    declared = schemas or RAW_SCHEMAS
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name, path in paths.items():
        schema = StructType(list(declared[name].fields) + [StructField(CORRUPT, StringType(), True)])
        try:
            df = (
                _reader(spark)
                .schema(schema)
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT)
                .csv(path)
                .withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
                .cache()
            )
            df.count()
            tables[name] = df
        except AnalysisException as err:
            failures[name] = str(err).splitlines()[0]
    return tables, failures


def rejected_csv_rows(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Rows a permissive load could not parse: table, source file and raw text."""
    parts = [
        df.filter(F.col(CORRUPT).isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.col(SOURCE_FILE).alias("file_path"),
            F.col(CORRUPT).alias("raw_record"),
        )
        for name, df in tables.items()
    ]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite ``path`` with the rows as CSV part files; list columns become text."""
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() in ("array", "map", "struct") else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    flat.write.mode("overwrite").option("header", header).option("escape", '"').csv(path)

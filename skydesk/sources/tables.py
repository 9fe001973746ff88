"""Loading the ticketing tables under their declared schemas.

Each table lives at ``{base_dir}/{name}.parquet`` (a file or a folder of part
files). Loading reads the parquet footers only, checks each against the
declared schema and returns a lazy, typed DataFrame; column pruning and filter
pushdown still reach the scan because the only added expressions are casts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skydesk.sources.schemas import PLANNING_SCHEMAS, TABLE_SCHEMAS

# Integer types that widen losslessly to bigint.
_WIDENS_TO_LONG = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


#: Part files whose footers are looked at together.
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A table's files do not carry its declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _readable_as(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        return isinstance(found, _WIDENS_TO_LONG)
    return type(found) is type(declared)


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless ``found`` has each declared column in a type that can be read as the declared one.

    A timestamp without a zone, a string holding numbers and a narrowing cast
    would be guesses.
    """
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(types[field.name], field.dataType):
            problems.append(f"column {field.name} is {types[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types; see :func:`check_schema`. Extra columns are dropped."""
    check_schema(df.schema, schema, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_every_file(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> T.StructType:
    """The declared columns as the part files under ``path`` hold them.

    Raises SchemaMismatch unless each part file has all of them, in readable
    types that are the same in every file. Only footers are read: each file's
    in a Spark task of its own, many at a time.
    """

    def stored(file: str) -> T.StructType:
        found = spark.read.parquet(file).schema
        check_schema(found, schema, f"{name}, {file}")
        return T.StructType([found[c] for c in schema.fieldNames()])

    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        first, *others = pool.map(stored, files)
    for file, found in zip(files[1:], others):
        if [f.dataType for f in found] != [f.dataType for f in first]:
            raise SchemaMismatch(f"{name}: {file} and {files[0]} differ in the type of a column")
    return first


# Paths whose files were already checked against their declared schema in a
# session, keyed with the path's modification time, with the file schema found:
# footers are read once per path until the files change.
_CHECKED: dict[tuple[int, str, int], T.StructType] = {}


def _modified_at(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hadoop_path).getModificationTime())


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one ticketing or planning table with its declared schema.

    The first read of a path in a session checks every part file with
    :func:`check_every_file`; later reads reuse what it found until the files
    change.
    """
    schema = {**TABLE_SCHEMAS, **PLANNING_SCHEMAS}[name]
    path = table_path(base_dir, name)
    key = (id(spark), path, _modified_at(spark, path))
    if key not in _CHECKED:
        _CHECKED[key] = check_every_file(spark, path, schema, name)
    return conform(spark.read.schema(_CHECKED[key]).parquet(path), schema, name)


@dataclass(frozen=True)
class Tables:
    """The six ticketing tables as lazy DataFrames."""

    staff: DataFrame
    flights: DataFrame
    passengers: DataFrame
    reservations: DataFrame
    tickets: DataFrame
    ticket_requests: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Load all six tables from ``base_dir`` under their declared schemas."""
    return Tables(**{name: read_table(spark, base_dir, name) for name in TABLE_SCHEMAS})

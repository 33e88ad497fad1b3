"""Loading and validation of a job's input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costloom import session
from costloom.concurrency import run_concurrently
from costloom.functions.rates import is_usable
from costloom.rules import Rules
from costloom.sources import schemas
from costloom.sources.folders import Folder

_MANUALLY_MAINTAINED_TABLES = (
    "encounter_structure",
    "specialty_code_map",
    "provider_taxonomy",
    "contributing_costs",
)


class Inputs:
    """The tables in one input folder, each a Parquet file or folder named ``<table>.parquet``.

    Each table is loaded and validated against its declared schema on first use, so the folder only needs the
    tables that the job reads. Manually maintained tables may be supplied as ``<table>.csv`` instead. To override
    a stored table, pass a DataFrame as a keyword argument named after it, or set a path in the session config
    ``spark.costloom.input.<table>``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        session.apply_defaults(spark)
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened = {
            name: schemas.enforce_schema(df, schemas.INPUTS[name], name)
            for name, df in overrides.items()
        }

    @property
    def rates(self) -> DataFrame:
        """The payer's flattened rate file."""
        return self._table("negotiated_rates")

    @property
    def rate_updates(self) -> DataFrame:
        """Change records for the rate file. Rows with the same ``update_id`` are duplicates."""
        return self._table("rate_updates")

    @property
    def rate_documents(self) -> DataFrame:
        """The top-level JSON objects of rate files that have not been flattened yet."""
        return self._table("rate_documents")

    @property
    def registry(self) -> DataFrame:
        """The provider registry, with one row per NPI."""
        return self._table("provider_registry")

    @property
    def registry_updates(self) -> DataFrame:
        """Change records for the registry. Rows with the same ``change_id`` are duplicates."""
        return self._table("registry_updates")

    @property
    def taxonomy(self) -> DataFrame:
        """The provider taxonomy, with one row per specialty."""
        return self._table("provider_taxonomy")

    @property
    def specialty_map(self) -> DataFrame:
        """The mapping from specialties to the billing codes they perform."""
        return self._table("specialty_code_map")

    @property
    def spec(self) -> DataFrame:
        """The encounter specification, with one line per billing code in each group."""
        return self._table("encounter_structure")

    @property
    def contributing(self) -> DataFrame:
        """Drug, supply and other costs that are added to a variation's rates."""
        return self._table("contributing_costs")

    def usable_rates(self, rules: Rules) -> DataFrame:
        """Return the rates that pass the cleaning rules, regardless of billing code."""
        return self.rates.filter(is_usable(rules))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a file stream, after validating the schema of its existing files."""
        self.require(table)
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.INPUTS[table]))
        # Pass the path as a glob so that it can be either a single file or a folder.
        folder, sep, name = self._path(table).rpartition("/")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{folder}{sep}{{{name}}}"
        )

    def require(self, *tables: str) -> "Inputs":
        """Eagerly load and validate ``tables`` in parallel, so that the job fails fast on invalid input."""
        run_concurrently(self.spark, *(partial(self._table, table) for table in tables))
        return self

    def replacing(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._folder, **(self._opened | overrides))

    def fingerprint(self, *tables: str) -> int:
        """Return a hash that changes when a file of the stored ``tables`` is added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self._path(table) for table in tables])
        return files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def _table(self, table: str) -> DataFrame:
        if table not in self._opened:
            path = self._path(table)
            schema = schemas.INPUTS[table]
            df = (
                self._read_csv(path, schema)
                if path.endswith(".csv")
                else self._read_parquet(path)
            )
            self._opened[table] = schemas.enforce_schema(df, schema, table)
        return self._opened[table]

    def _path(self, table: str) -> str:
        if path := self.spark.conf.get(session.INPUT_PATH_PREFIX + table, None):
            return path.rstrip("/")
        if table in _MANUALLY_MAINTAINED_TABLES:
            input_folder = Folder(self.spark, self._folder)
            if input_folder.has(f"{table}.csv") and not input_folder.has(
                f"{table}.parquet"
            ):
                return f"{self._folder}/{table}.csv"
        return f"{self._folder}/{table}.parquet"

    def _read_parquet(self, path: str) -> DataFrame:
        """Read a Parquet table with its stored schema, interpreting ``timestamp_ntz`` columns as UTC."""
        df = self.spark.read.parquet(path)
        session.scale_shuffle_partitions(
            self.spark, Folder(self.spark, path).matched_size()
        )
        dtypes = dict(df.dtypes)
        type_overrides = {
            column: "timestamp"
            for column, data_type in dtypes.items()
            if data_type == "timestamp_ntz"
        }
        return (
            self.spark.read.schema(schemas.to_ddl(dtypes | type_overrides)).parquet(
                path
            )
            if type_overrides
            else df
        )

    def _read_csv(self, path: str, schema: schemas.Schema) -> DataFrame:
        """Read a CSV exported from a spreadsheet, matching columns by header name.

        Strings keep their whitespace and leading zeros; a malformed number raises an error.
        """
        csv_options = {
            "header": True,
            "escape": '"',
            "multiLine": True,
            "mode": "FAILFAST",
        }
        dtypes = {
            column: schema.get(column, "string")
            for column in self.spark.read.csv(path, **csv_options).columns
        }
        df = self.spark.read.csv(path, schema=schemas.to_ddl(dtypes), **csv_options)
        # Empty cells are read as null, but an empty modifier is a valid value that denotes the whole service.
        return df.fillna({"modifier": ""}) if "modifier" in dtypes else df

"""Distributed JDBC reads and writes for the staging table of a relational warehouse."""

import itertools
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratebook.schemas import MAX_TEXT_LENGTH, STAGED_RATES
from ratebook.session import is_one_process

# Spark config key for the JDBC URL to use when a job does not specify one.
DATABASE_URL_KEY = "spark.ratebook.databaseUrl"

# Some databases measure length in UTF-16 units, and a character in a code may take two.
_COLUMN_TYPES = (
    f"release_name VARCHAR(4000), code VARCHAR({2 * MAX_TEXT_LENGTH}), "
    f"rvu VARCHAR({MAX_TEXT_LENGTH}), effective_date VARCHAR({MAX_TEXT_LENGTH}), "
    f"insert_dttm VARCHAR({MAX_TEXT_LENGTH})"
)
_JDBC_BATCH_SIZE = 10_000
_ROWS_PER_CONNECTION = 25_000
_SAMPLES_PER_CONNECTION = 50
_MAX_LOAD_ATTEMPTS = 3


def get_default_url(spark: SparkSession) -> str:
    """Return the session's JDBC URL, falling back to a new in-memory database.

    The fallback uses the Derby bundled with Spark. It is only visible within its own process, so
    it requires a local session.
    """
    if url := spark.conf.get(DATABASE_URL_KEY, None):
        return url
    if not is_one_process(spark):
        raise ValueError(
            f"pass a JDBC address that all executors can reach, or set {DATABASE_URL_KEY}"
        )
    # Derby would otherwise write its log into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:ratebook-{uuid.uuid4().hex};create=true"


@dataclass(frozen=True)
class StagingDatabase:
    """A staging table accessed over JDBC. ``properties`` are passed to each connection."""

    spark: SparkSession
    url: str
    table: str = "staged_rates"
    max_connections: int = 16
    properties: dict[str, str] = field(default_factory=dict)

    def reload(self, rows: DataFrame) -> DataFrame:
        """Truncate and reload the table, then return a DataFrame that reads from it.

        Each task inserts in one transaction. A task lost just after committing is retried and
        inserts duplicates, so the row count is verified and the load is retried on a mismatch.
        """
        n_rows = rows.count()
        n_connections = min(self.max_connections, n_rows // _ROWS_PER_CONNECTION + 1)
        writer = rows.select(*STAGED_RATES.columns).write.options(
            truncate=True,
            createTableColumnTypes=_COLUMN_TYPES,
            batchsize=_JDBC_BATCH_SIZE,
            numPartitions=n_connections,
            isolationLevel="READ_COMMITTED",
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, self.table, "overwrite", self.properties)
            if self.count() == n_rows:
                return self.read(_compute_partition_bounds(rows, n_rows, n_connections))
        raise RuntimeError(
            f"{self.table} does not hold the {n_rows} rows that were sent to it"
        )

    def count(self) -> int:
        query = f"(SELECT COUNT(*) AS n FROM {self.table}) counted"
        return self.spark.read.jdbc(
            self.url, query, properties=self.properties
        ).first()[0]

    def read(self, partition_bounds: list[str]) -> DataFrame:
        """Read the table in parallel, with one connection per code range defined by the bounds."""
        predicates = self._code_ranges(partition_bounds) if partition_bounds else None
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        df = reader.jdbc(
            self.url, self.table, predicates=predicates, properties=self.properties
        )
        return df.select(
            *(col(name).alias(name, metadata={}) for name in STAGED_RATES.columns)
        )

    def _code_ranges(self, partition_bounds: list[str]) -> list[str]:
        """Build index-friendly range predicates that together match each row exactly once.

        The database's collation may differ, so bounds are ordered by its row count below each one.
        """
        db_columns = self.spark.read.jdbc(
            self.url, self.table, properties=self.properties
        ).columns
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        code_col = dialect.quoteIdentifier(
            next(name for name in db_columns if name.lower() == "code")
        )
        count_exprs = ", ".join(
            f"COUNT(CASE WHEN {code_col} < '{bound}' THEN 1 END) AS below_{index}"
            for index, bound in enumerate(partition_bounds)
        )
        query = f"(SELECT {count_exprs} FROM {self.table}) counted"
        counts_below = self.spark.read.jdbc(
            self.url, query, properties=self.properties
        ).first()
        sorted_bounds = [
            bound
            for _, bound in sorted(dict(zip(counts_below, partition_bounds)).items())
        ]
        inner_ranges = itertools.pairwise(sorted_bounds)
        return [
            f"{code_col} < '{sorted_bounds[0]}' OR {code_col} IS NULL",
            *(
                f"{code_col} >= '{low}' AND {code_col} < '{high}'"
                for low, high in inner_ranges
            ),
            f"{code_col} >= '{sorted_bounds[-1]}'",
        ]


def _compute_partition_bounds(
    rows: DataFrame, n_rows: int, n_partitions: int
) -> list[str]:
    """Return codes that split the rows into roughly equal ranges. All are safe as SQL literals."""
    if n_partitions == 1:
        return []
    n_samples = n_partitions * _SAMPLES_PER_CONNECTION
    alphanumeric_df = rows.select("code").filter(col("code").rlike(r"^[A-Za-z0-9]+\z"))
    sample = (
        alphanumeric_df.sample(min(1.0, n_samples / n_rows), seed=0)
        .orderBy("code")
        .take(2 * n_samples)
    )
    return sorted(
        {
            sample[len(sample) * n // n_partitions].code
            for n in range(1, n_partitions)
            if sample
        }
    )

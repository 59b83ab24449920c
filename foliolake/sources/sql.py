"""The SQL source: the two lookup tables of a database, read in parallel and replaced whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The lookup join as a server database runs it itself; ``{key}`` is a further column to split the read on.
PUBLISHER_LOOKUP_QUERY = (
    "SELECT m.isbn, m.publisher, p.publisher_country, p.language{key} "
    "FROM books_metadata m LEFT JOIN publisher_metadata p ON m.publisher = p.publisher"
)


class SqlSource:
    """A SQL database holding books_metadata and publisher_metadata."""

    def lookup_rows(self, spark: SparkSession) -> DataFrame:
        """The lookup join (books LEFT JOIN publishers on publisher), run by the database."""
        raise NotImplementedError

    def read_table(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        raise NotImplementedError

    def replace_table(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError


class JdbcSource(SqlSource):
    """A server database reached over JDBC.

    ``key`` names an indexed whole-number column of ``books_metadata`` without
    large gaps. Reads of that table and of the lookup join are then split into
    ``partitions`` ranges of it; without a key, one connection reads all.
    Text keeps the length and type that the database gives it.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None, key: str | None = None, partitions: int = 16):
        self.url = url
        self.properties = dict(properties or {})
        self.key = key
        self.partitions = partitions

    def _read(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.jdbc(self.url, f"({query}) q", properties=self.properties)

    def _read_ranges(self, spark: SparkSession, query: str) -> DataFrame:
        low, high = self._read(spark, f"SELECT MIN({self.key}) AS low, MAX({self.key}) AS high FROM books_metadata").first()
        if low is None:
            return self._read(spark, query)
        return spark.read.jdbc(
            self.url, f"({query}) q", column=self.key, lowerBound=int(low), upperBound=int(high) + 1,
            numPartitions=self.partitions, properties=self.properties,
        )

    def lookup_rows(self, spark: SparkSession) -> DataFrame:
        if self.key is None:
            return self._read(spark, PUBLISHER_LOOKUP_QUERY.format(key=""))
        return self._read_ranges(spark, PUBLISHER_LOOKUP_QUERY.format(key=f", m.{self.key}")).drop(self.key)

    def read_table(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        names = [column.split()[0] for column in schema.split(",")]
        if self.key is None or table != "books_metadata":
            return self._read(spark, f"SELECT {', '.join(names)} FROM {table}")
        columns = dict.fromkeys([*names, self.key])
        return self._read_ranges(spark, f"SELECT {', '.join(columns)} FROM {table}").select(*names)

    def replace_table(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").jdbc(self.url, table, properties=self.properties)


class StoredSource(SqlSource):
    """The two tables as Parquet folders ``<root>/<table>.parquet`` on shared storage; Spark runs the join."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def lookup_rows(self, spark: SparkSession) -> DataFrame:
        books = self.read_table(spark, "books_metadata", "isbn string, publisher string")
        facts = self.read_table(spark, "publisher_metadata", "publisher string, publisher_country string, language string")
        return books.join(facts, "publisher", "left").select("isbn", "publisher", "publisher_country", "language")

    def read_table(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.root}/{table}.parquet")

    def replace_table(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{table}.parquet")

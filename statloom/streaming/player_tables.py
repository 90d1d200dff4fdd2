"""The flat player tables in a database, kept equal to the current player documents while records arrive."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from statloom.operators import messages as M
from statloom.operators import normalize as norm
from statloom.sinks.tables import TableStore, swap_rows

logger = logging.getLogger(__name__)

KEY = "PlayerID"
VERSIONS = "player_versions"
REST = "_rest"


class PlayerTables:
    """``player_info`` and one ``player_<category>`` table per stats category, each with only the rows of current documents.

    A batch first writes its documents' rows to staging tables, one distributed write per table. Then one
    transaction swaps the rows of all players that have a newer version, so readers never see a mix. The table
    ``player_versions`` holds the version of each player. Thereby a replayed batch or a late older record changes nothing.
    """

    def __init__(self, store: TableStore, documents: StructType, rejected: str):
        self.store, self.rejected = store, rejected.rstrip("/")
        self.document = StructType([documents["info"], documents["stats"], StructField(REST, StringType())])
        self.categories = [f.name for f in documents["stats"].dataType.fields]

    def _tables(self, docs: DataFrame) -> dict[str, DataFrame]:
        return {"player_info": norm.flatten_info(docs)} | {f"player_{c}": norm.unnest_stats(docs, c) for c in self.categories}

    def create(self, documents: DataFrame) -> None:
        """Fill the tables from stored documents, unless an earlier run did."""
        spark = documents.sparkSession
        if self.store.exists(spark, VERSIONS):
            return
        for name, rows in self._tables(documents).items():
            self.store.write(rows, name, keys=(KEY,))
        self.store.write(spark.createDataFrame([], f"{KEY} string, version string"), VERSIONS, keys=(KEY, "version"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the tables up to date with a batch of topic records. Records that can't be used are logged
        and written below ``rejected`` with a reason; so is a table that can't be written, and the others go on."""
        spark = batch.sparkSession
        checked = M.checked_records(batch).persist()
        players = checked.where("reason IS NULL AND type = 'player'")
        text = F.col("value").cast("string")
        # Spark keeps a document's text in the last column if a value doesn't fit its column.
        typed = players.withColumn("d", F.from_json(text, self.document, {"columnNameOfCorruptRecord": REST}))
        typed = M.latest_versions(typed.where(F.col(f"d.{REST}").isNull()).select("_id", *M.ORDER, "d"), keys=("_id",)).persist()
        position = F.concat(F.lpad(F.unix_micros("timestamp"), 20, "0"), F.lpad(F.col("partition").cast("string"), 12, "0"), F.lpad(F.col("offset").cast("string"), 20, "0"))
        misfits = players.where(F.from_json(text, self.document, {"columnNameOfCorruptRecord": REST})[REST].isNotNull())
        failed = checked.where(F.col("reason").isNotNull()).unionByName(misfits.withColumn("reason", F.lit("does_not_fit")))
        try:
            failed.select(*M.RECORD_KEY, "_id", "reason", "value").write.mode("overwrite").parquet(f"{self.rejected}/batch={batch_id}")
            counts = spark.read.parquet(f"{self.rejected}/batch={batch_id}").groupBy("reason").count().collect()
            if counts:
                logger.warning("batch %d: rejected %s, see %s", batch_id, {r["reason"]: r["count"] for r in counts}, self.rejected)
            if typed.isEmpty():
                return
            staged = "new_player_versions"
            self.store.write(typed.select(F.col("_id").alias(KEY), position.alias("version")), staged, keys=(KEY, "version"))
            swaps = []
            for name, rows in self._tables(typed.select("_id", "d.*")).items():
                source = f"new_{name}"
                try:
                    self.store.write(rows, source, keys=(KEY,))
                except (PySparkException, Py4JJavaError) as error:
                    logger.error("batch %d: table %s gets no new rows: %s", batch_id, name, error)
                    source = None
                swaps += swap_rows(name, KEY, staged, source, rows.columns)
            known = f'SELECT 1 FROM "{VERSIONS}" v WHERE v."{KEY}" = "{staged}"."{KEY}" AND v."version" >= "{staged}"."version"'
            self.store.execute(spark, [f'DELETE FROM "{staged}" WHERE EXISTS ({known})', *swaps, *swap_rows(VERSIONS, KEY, staged, staged, [KEY, "version"])])
        finally:
            typed.unpersist()
            checked.unpersist()


def start_player_tables(records: DataFrame, documents: DataFrame, store: TableStore, out: str, interval: str = "5 seconds") -> StreamingQuery:
    """Keep the player tables in ``store`` current from a stream of topic records, until the caller stops the query.

    ``documents`` are the stored players to start from. The query's checkpoint and the rejected records lie below ``out``;
    starting again with the same folder goes on after the last finished batch.
    """
    tables = PlayerTables(store, documents.schema, f"{out}/rejected")
    tables.create(documents)
    return (records.writeStream.foreachBatch(tables.apply).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(processingTime=interval).start())

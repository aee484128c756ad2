"""Bus telemetry to a relational table: ``(partition, offset, deploy_num, plate_num, lglat)``.

Rows reach the table through ``foreachBatch``. Each batch first removes whatever rows a
previous attempt of the same batch id wrote, then inserts, so a replayed batch never
doubles rows. Short messages go to a quarantine table instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import field
from tidepool.sources.sinks import latest_batch_folder

FIELDS = 15


def parse_positions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid messages (at least 15 comma-separated fields) and the short ones."""
    parts = F.split(F.col("value"), ",", -1)
    tagged = messages.withColumn("_f", parts)
    ok = F.size("_f") >= FIELDS
    rows = tagged.where(ok).select("partition", "offset", field(F.col("_f"), 0).alias("deploy_num"),
                                   field(F.col("_f"), 3).alias("plate_num"), field(F.col("_f"), 4).alias("lglat"))
    short = tagged.where(~ok).select("topic", "partition", "offset", "value",
                                     F.lit(f"fewer than {FIELDS} fields").alias("reason"))
    return rows, short


@dataclass
class JdbcTable:
    """A database table reached over JDBC; the driver class must be on the classpath."""

    url: str
    table: str
    properties: dict[str, str] = dc_field(default_factory=dict)

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.prepareStatement(f"DELETE FROM {self.table} WHERE batch_id = ?")
            stmt.setLong(1, batch_id)
            stmt.executeUpdate()
            stmt.close()
        finally:
            conn.close()
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.jdbc(self.url, self.table, mode="append", properties=self.properties))


@dataclass
class FolderTable:
    """A Parquet table with one partition per batch id, replaced when a batch is replayed."""

    path: str

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def positions_batch_writer(table, quarantine_path: str):
    """The ``foreachBatch`` function: quarantine short messages, then replace the batch's rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, short = parse_positions(batch)
        short.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        table.replace_batch(rows, batch_id)

    return write


def parse_reports(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(plate_num, reported_at, lglat, deploy_num)`` of valid messages, and the others with a reason."""
    tagged = messages.withColumn("_f", F.split(F.col("value"), ",", -1))
    text = field(F.col("_f"), 8)
    at = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    tagged = tagged.withColumn("reported_at", at).withColumn(
        "reason", F.when(F.size("_f") < FIELDS, F.lit(f"fewer than {FIELDS} fields"))
                   .when(F.col("reported_at").isNull(), F.lit("bad report time")))
    valid = tagged.where("reason is null and value is not null").select(
        field(F.col("_f"), 3).alias("plate_num"), "reported_at", field(F.col("_f"), 4).alias("lglat"),
        field(F.col("_f"), 0).alias("deploy_num"))
    return valid, tagged.where("reason is not null").select("topic", "partition", "offset", "value", "reason")


def latest_positions_writer(state_root: str, quarantine_path: str):
    """The ``foreachBatch`` function that keeps one row per vehicle, its latest report.

    Each batch is reduced to its latest reports, merged with the table that the batch before
    left and stored under its own id, so a repeated batch gives the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        reports, invalid = parse_reports(batch)
        invalid.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        before = latest_batch_folder(batch.sparkSession, state_root, below=batch_id)
        if before:
            reports = reports.unionByName(batch.sparkSession.read.schema(reports.schema).parquet(before))
        latest = reports.groupBy("plate_num").agg(F.max(F.struct("reported_at", "lglat", "deploy_num")).alias("r"))
        latest.select("plate_num", "r.*").write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")

    return write

"""Incremental batch ingestion of a landing folder, using a distributed file listing instead of a file stream.

A file stream tracks every file name on the driver, ignores subfolders and skips empty files. A sweep tracks file
names in a table. It claims files that no earlier sweep has claimed and assigns them to batches before reading them,
so the next run can resume an interrupted one with identical batches.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from mastwatch.operators.skew import with_running_totals
from mastwatch.session import checkpoint
from mastwatch.sources.catalog import BYTES_PER_BATCH
from mastwatch.sources.exports import delivery_id
from mastwatch.sources.folders import Folder
from mastwatch.sources.listing import can_list, list_files, with_bodies
from mastwatch.sources.table import Step, Table
from mastwatch.streaming.landing import CLAIMS, LandingIngest

_CLAIM_DDL = "batch_id bigint, name string, n_bytes bigint, modified_at timestamp, run string, batch bigint, sweep int"


class LandingSweep:
    """Recursively ingest the files in `landing_path` into the `LandingIngest` tables under `path`.

    Files are identified by path and modification time, so a redelivered file counts as new. `claims` has one row per
    file. The landing folder is never modified, and files that have a receipt can be deleted from it at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        path: str,
        store_path: str | None = None,
        store_name: str | None = None,
    ):
        if not can_list(spark, landing_path):
            raise ValueError(
                f"{landing_path} isn't a folder that the executors can list."
            )
        if Folder(spark, path).has("checkpoint"):
            raise ValueError(
                f"{path} is fed by a stream, whose files a sweep would store again."
            )
        self.spark = spark
        self.landing = Folder(spark, landing_path).path
        self.ingest = LandingIngest(spark, path, store_path, store_name)
        self.claims = Table(
            spark, f"{path}/{CLAIMS}", "sweep", sort_by=["batch"]
        ).create(_CLAIM_DDL)

    def run(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Resume the last sweep, ingest new files oldest first, and return the receipts of all files so far.

        A batch can exceed `bytes_per_batch` by less than one file. A claimed file that is deleted or replaced before it
        is read gets a receipt routing it to the error folder, and its replacement is claimed as a new file.
        """
        last_sweep_id = max(self.claims.partitions(), default=0)
        if last_sweep_id:
            self._work_off(last_sweep_id)
        new_files = self._new_files()
        if not new_files.isEmpty():
            self._claim(new_files, last_sweep_id + 1, bytes_per_batch)
            self._work_off(last_sweep_id + 1)
        return self.ingest.result()

    def _new_files(self) -> DataFrame:
        path = concat(lit(f"{self.landing}/"), "name")
        listing = list_files(self.spark, self.landing).withColumn(
            "batch_id", delivery_id(path, col("modified_at"))
        )
        # Claims for files older than the oldest listed file can't match, so prune them before the join.
        min_modified_micros = listing.agg(F.min(unix_micros("modified_at"))).first()[0]
        recent_claims = self.claims.read().filter(
            col("modified_at")
            >= timestamp_micros(lit(min_modified_micros).cast("long"))
        )
        return checkpoint(
            listing.join(recent_claims.select("batch_id"), "batch_id", "left_anti")
        )

    def _claim(self, files: DataFrame, sweep_id: int, bytes_per_batch: int) -> None:
        """Assign `files` to batches and append them to `claims`.

        The `run` column gives the sweep's loads a unique ID, since other work folders may write to the same store.
        """
        with_totals = with_running_totals(
            files, [], [col("modified_at"), col("name")], ["n_bytes"]
        )
        batch_number = expr(f"(n_bytes_so_far - n_bytes) DIV {bytes_per_batch:d}")
        claims = with_totals.withColumns(
            {
                "run": lit(f"sweep-{uuid.uuid4().hex}"),
                "batch": batch_number,
                "sweep": lit(sweep_id),
            }
        )
        self.claims.append(claims, Step("sweep", sweep_id))

    def _work_off(self, sweep_id: int) -> None:
        claims = self.claims.read([sweep_id])
        for load_id in sorted(
            Step(*row) for row in claims.select("run", "batch").distinct().collect()
        ):
            if not self.ingest.receipts.has_done(load_id):
                files = with_bodies(
                    claims.filter(col("batch") == load_id.number),
                    self.landing,
                    null_if_changed=True,
                )
                file_name = substring_index("name", "/", -1)
                received_at = col("modified_at")
                self.ingest.write(
                    files.withColumns(
                        {"file_name": file_name, "received_at": received_at}
                    ),
                    load_id,
                )

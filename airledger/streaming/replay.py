"""Replay stored rows through a streaming job, to seed its tables or to test it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from airledger.sources.files import create_file_stream_reader
from airledger.sources.scratch import new_scratch_location
from airledger.streaming.job import StreamJob

REPLAY_BATCHES = 2


def replay(
    df: DataFrame, job: StreamJob, deliveries: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay ``df`` through the job in ``deliveries`` batches and return the job's result.

    Rows are assigned to batches by hash, so each batch spans the full history and data arrives out of order. The job
    stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_location(spark, "waiting")
    source_dir = new_scratch_location(spark, "inbox").create_own_folder()
    hash_bucket = pmod(xxhash64(*df.columns), deliveries)

    stream_df = (
        create_file_stream_reader(spark)
        .schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir.path)
    )
    for batch_index in range(deliveries):
        # A single write partitioned by batch would make each task sort its entire input.
        batch_df = df.filter(hash_bucket == batch_index)
        batch_dir = staging_dir / f"delivery-{batch_index}"
        if not batch_df.isEmpty():
            batch_df.write.parquet(batch_dir.path)
            batch_dir.publish_as(source_dir / batch_dir.name)
        job.catch_up(stream_df)
    return job.result()

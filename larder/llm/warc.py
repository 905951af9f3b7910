"""Write pages to WARC archives as HTTP transactions, read the records, and assemble them into captures."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.runtime import map_partitions
from larder.llm.storage import new_task_attempt_path, create_file, open_file
from larder.llm.warc_format import serialize_warcinfo, parse_archive, serialize_capture
from larder.operators.keyed import union_all
from larder.session import task_count
from larder.sources.files import HadoopFileSystem
from larder.sources.scratch import materialize, staged

_RECORD_SCHEMA = """
    record_id string, record_type string, url string, date string, concurrent_to array<string>, refers_to string,
    http_line string, fields array<struct<name: string, value: string>>,
    payload_bytes bigint, payload_digest string, payload binary
"""
_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_AUXILIARY_RECORD_TYPES = ("request", "metadata")
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 1 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a request, a response and a metadata record for each ``page_id``, ``url`` and ``html`` row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores the payload, and
    the others become revisit records referring to it. Null ids sort lowest, and the larger URL breaks ties. Rows that
    match in all three columns produce identical records, including record ids. Null html is written as an empty
    payload, and long html is never truncated. A missing URL becomes ``about:blank``. Other columns are ignored, and
    empty input produces no archives.

    Returns the ``path`` of each archive. The archives are also listed in the folder's ``index`` Parquet table, which
    must not already exist.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    fs.make_folder()
    output_folder = fs.folder
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = new_task_attempt_path(output_folder, ".warc.gz")
        filename = path.rpartition("/")[2]
        with create_file(path) as sink:
            sink.write(serialize_warcinfo(filename, date))
            for batch in chain([first_batch], batches):
                sink.write(
                    b"".join(
                        [
                            serialize_capture(**page, date=date)
                            for page in batch.to_pylist()
                        ]
                    )
                )
        yield pa.record_batch({"file": [filename]})

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload
    ).withColumn("digest", F.sha2("payload", 256))
    page_key = F.struct("page_id", "url")
    pages_by_digest = hashed_pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicate_digests = pages_by_digest.agg(
        F.max(page_key).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    with staged(duplicate_digests) as originals:
        original = F.when(F.col("original") != page_key, F.col("original")).alias(
            "original"
        )
        pages_to_write = hashed_pages.join(originals, "digest", "left").select(
            "page_id", "url", "payload", original
        )
        index = materialize(
            map_partitions(pages_to_write, write_archive, "file string"),
            fs.locate("index"),
        )
    return index.select(F.concat(F.lit(f"{output_folder}/"), "file").alias("path"))


def read_records(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read one row per record from each ``path``, streaming so that archives need not fit in memory.

    ``fields`` holds a record's HTTP headers or metadata. ``payload_bytes`` and the SHA-1 ``payload_digest`` are
    computed from the bytes read; the payload itself is included only if ``payloads`` is set. A missing record id is
    generated from the archive path and record index. A corrupt archive yields its records up to the point of
    corruption, followed by one record of type ``damaged``. Null paths are skipped.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(_RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(path), _BATCH_BYTES) as source:
                for record_index, record in enumerate(parse_archive(source)):
                    record["record_id"] = (
                        record.get("record_id") or f"<{path}#{record_index}>"
                    )
                    rows.append(record)
                    buffered_bytes += (
                        record.get("payload_bytes") or 0
                    ) + _RECORD_OVERHEAD
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths = (
        archives.select("path").dropna().repartition(task_count(archives.sparkSession))
    )
    return map_partitions(paths, read_archives, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``capture_id``, ``response``, ``requests`` and ``metadata`` for each response, revisit or resource.

    Records are grouped when WARC-Concurrent-To links them in either direction, directly or through other request and
    metadata records, even across archives. A record reachable from several captures is assigned to the nearest, with
    ties broken by smallest id. An orphan record becomes its own capture with a null response. Duplicate responses
    produce duplicate captures, while request and metadata records are deduplicated. Other record types are dropped.
    """
    records = materialize(records)
    response_records, auxiliary_records = (
        records.where(F.col("record_type").isin(*types))
        for types in (_RESPONSE_RECORD_TYPES, _AUXILIARY_RECORD_TYPES)
    )
    members = auxiliary_records.select("record_id", F.struct("*").alias("record"))
    members = members.join(
        _link_auxiliary_records(response_records, auxiliary_records),
        "record_id",
        "left",
    )
    aggregations = [
        F.sort_array(
            F.collect_set(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            )
        ).alias(name)
        for record_type, name in zip(_AUXILIARY_RECORD_TYPES, ("requests", "metadata"))
    ]
    auxiliary_by_capture = members.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(*aggregations)
    responses = response_records.select(
        F.col("record_id").alias("capture_id"), F.struct("*").alias("response")
    )
    captures = responses.join(auxiliary_by_capture, "capture_id", "full")
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` that each revisit refers to, if present."""
    captures = materialize(captures)
    revisits = captures.withColumn("original_id", F.col("response.refers_to")).where(
        "original_id IS NOT NULL"
    )
    responses = captures.where("response.record_type = 'response'").withColumnRenamed(
        "capture_id", "original_id"
    )
    referenced = responses.join(
        revisits.select("original_id").distinct(), "original_id"
    ).groupBy("original_id")
    # Materialize first so that adaptive query execution can split the skewed join when one payload has many revisits.
    originals = materialize(
        referenced.agg(F.min(F.struct("response", "metadata")).alias("original"))
    )
    resolved = revisits.join(originals, "original_id", "left").drop("original_id")
    return resolved.unionByName(
        captures.where("response.refers_to IS NULL"), allowMissingColumns=True
    )


def _link_auxiliary_records(
    response_records: DataFrame, auxiliary_records: DataFrame
) -> DataFrame:
    """Assign auxiliary records to captures by breadth-first search from the response records.

    Each hop costs one join. Most crawlers' archives need only one hop.
    """
    edge_cols = ["record_id", F.explode("concurrent_to").alias("other")]
    reverse_edges = (
        response_records.unionByName(auxiliary_records)
        .select(*edge_cols)
        .selectExpr("other AS record_id", "record_id AS other")
    )
    pending_edges = auxiliary_records.select(*edge_cols).unionByName(
        reverse_edges.join(auxiliary_records, "record_id", "left_semi")
    )
    frontier = response_records.selectExpr(
        "record_id", "record_id AS capture_id"
    ).distinct()
    assignments = []
    while True:
        candidates = pending_edges.join(
            frontier.withColumnRenamed("record_id", "other"), "other", "left"
        ).groupBy("record_id")
        hop_result = materialize(
            candidates.agg(
                F.min("capture_id").alias("capture_id"),
                F.collect_set("other").alias("others"),
            )
        )
        frontier = hop_result.where("capture_id IS NOT NULL").drop("others")
        pending_edges = hop_result.where("capture_id IS NULL").select(
            "record_id", F.explode("others").alias("other")
        )
        assignments.append(frontier)
        if pending_edges.isEmpty() or frontier.isEmpty():
            return union_all(assignments)

"""Test data builders, helpers and pure Python reference implementations. All records are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regsift.operators.cleansing import cleanse
from regsift.schema import SOURCE_HEADERS, SOURCE_SCHEMA
from regsift.sources.tables import TABLE_SCHEMAS, table_path
from regsift.workspace import materialize

HEADER = ",".join(SOURCE_HEADERS.values())

VALID_RECORD = {
    "entity_id": "1",
    "entity_name": "Harbour Mills Ltd",
    "entity_type": "Company",
    "registration_number": "AB1234567890",
    "incorporation_date": "2010-05-12",
    "country": "Canada",
    "country_code": "CA",
    "state": "Ontario",
    "state_code": "ON",
    "status": "Active",
    "industry": "Farming",
    "contact_email": "desk@harbour.test",
    "last_update": "6/15/22",
}
BLANK_RECORD = dict.fromkeys(VALID_RECORD)


def record(**overrides):
    return VALID_RECORD | overrides


def update(update_id, source_system="portal", day=1, **overrides):
    """Build an update received at 23:59:59 UTC on the given day of February 2025."""
    received_at = datetime(2025, 2, day, 23, 59, 59, tzinfo=UTC)
    return record(
        update_id=update_id,
        source_system=source_system,
        received_at=received_at,
        **overrides,
    )


def csv_line(**overrides):
    return ",".join(value or "" for value in record(**overrides).values())


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a DDL schema string."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(pa_schema.names, row))
            for row in rows
        ],
        pa_schema,
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark, *rows):
    return make_df(spark, rows, SOURCE_SCHEMA)


def make_cleansed_df(spark, *rows):
    return cleanse(make_raw_df(spark, *rows))


def write_tables(folder, **tables):
    """Write each input table to ``folder`` as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def collect_column(df, column_name):
    return [row[0] for row in df.select(column_name).collect()]


def to_multiset(data):
    """Return the rows of a DataFrame or Arrow table as a Counter for order-independent comparison."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        if isinstance(value, datetime):
            return value.timestamp()
        return tuple(value) if isinstance(value, list) else value

    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        zip(*[map(normalize_value, column.to_pylist()) for column in table.columns])
    )


def max_partition_size(df):
    return max(collect_column(df.groupBy(F.spark_partition_id()).count(), "count"))


def collect_task_metrics(spark, job, folder):
    """Run ``job``, evaluate its DataFrame and return per-task metrics from an event log written to ``folder``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        job().write.format("noop").mode("overwrite").save()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        return [
            event["Task Metrics"]
            for event in map(json.loads, event_log)
            if "Task Metrics" in event
        ]


def measure_shuffle_bytes(spark, job, folder):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in collect_task_metrics(spark, job, folder)
    )


def measure_rows_read(spark, job, folder):
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, job, folder)
    )


def make_distinct_records(spark, num_records):
    """Materialize cleansed records for distinct companies, with hash-derived registration numbers and names."""
    unique_columns = {
        "entity_id": F.expr("string(id)"),
        "entity_name": F.expr("upper(base64(unhex(sha1(string(id)))))"),
        "registration_number": F.expr(
            "concat('AB', 1000000000 + pmod(xxhash64(id), 9000000000))"
        ),
        "contact_email": F.expr("concat('desk@', md5(string(id)), '.test')"),
    }
    df = (
        spark.range(num_records)
        .crossJoin(make_cleansed_df(spark, record()))
        .withColumns(unique_columns)
    )
    return materialize(df.drop("id"), "records")


def levenshtein(left, right):
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        current = [i]
        for j, b in enumerate(right):
            current.append(
                min(previous[j + 1] + 1, current[j] + 1, previous[j] + (a != b))
            )
        previous = current
    return previous[-1]


def add_typos(rng, text, max_edits, alphabet):
    """Apply up to ``max_edits`` random insertions, deletions and substitutions. No edit leaves the text empty."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        inserted, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * inserted + text[pos + removed :]
            or alphabet[0]
        )
    return text


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

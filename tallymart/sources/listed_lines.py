"""Read text files in place when ``spark.read`` treats their names as hidden or cannot resolve them.

Only Spark's file listing rejects these names. This module bypasses it by passing byte ranges directly to the text
scan, so tasks read the files like any others. It relies on Spark-internal classes.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tallymart.operators.frames import union_by_name
from tallymart.sources.files import FileEntry

_READ_OPTIONS = {
    "lineSep": "\n",
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}
# The local file system keeps a checksum file for each file, which fails for names containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_listed_lines(spark: SparkSession, files: Mapping[str, FileEntry]) -> DataFrame:
    """Read the lines of one or more files as ``place`` (file key), ``start`` (split offset), ``line_id`` and ``value``.

    Line ids increment within a split. A read error truncates only its own split.
    """
    file_groups = defaultdict(dict)
    for path_key, file in files.items():
        file_groups[":" in file.name and file.path.startswith("file:")][path_key] = file
    lines_df = union_by_name(
        _scan(
            spark,
            group,
            _READ_OPTIONS | _NO_CHECKSUM_OPTIONS if skip_checksum else _READ_OPTIONS,
        )
        for skip_checksum, group in file_groups.items()
    )
    return lines_df.select(
        "place", "start", monotonically_increasing_id().alias("line_id"), "value"
    )


def _scan(
    spark: SparkSession, files: Mapping[str, FileEntry], options: dict[str, str]
) -> DataFrame:
    jvm_session = spark._jsparkSession
    spark_pkg = spark._jvm.org.apache.spark
    to_seq = spark._jvm.PythonUtils.toSeq
    datasources = spark_pkg.sql.execution.datasources
    parse_ddl = spark_pkg.sql.types.StructType.fromDDL
    session_state = jvm_session.sessionState()
    scala_options, empty_metadata = map(
        spark._jvm.PythonUtils.toScalaMap, (options, {})
    )
    empty_seq = to_seq([])
    empty_hosts = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.String, 0)
    new_row = spark_pkg.sql.catalyst.InternalRow.fromSeq
    new_split = datasources.PartitionedFile

    splits = []
    max_split_bytes = session_state.conf().filesMaxPartitionBytes()
    for path_key, file in files.items():
        utf8_key = spark_pkg.unsafe.types.UTF8String.fromString(path_key)
        path = spark_pkg.paths.SparkPath.fromPathString(file.path)
        for split_no, start in enumerate(range(0, file.size, max_split_bytes)):
            partition_fields = new_row(to_seq([utf8_key, split_no]))
            length = min(max_split_bytes, file.size - start)
            splits.append(
                new_split(
                    partition_fields,
                    path,
                    start,
                    length,
                    empty_hosts,
                    0,
                    file.size,
                    empty_metadata,
                )
            )

    data_schema = parse_ddl("value string")
    partition_fields = parse_ddl("place string, split int")
    reader = datasources.text.TextFileFormat().buildReaderWithPartitionValues(
        jvm_session,
        data_schema,
        partition_fields,
        data_schema,
        empty_seq,
        scala_options,
        session_state.newHadoopConfWithOptions(scala_options),
    )
    output_schema = parse_ddl("value string, place string, split int")
    file_partitions = datasources.FilePartition.getFilePartitions(
        jvm_session, to_seq(splits), max_split_bytes
    )
    source_options = spark_pkg.sql.catalyst.FileSourceOptions(scala_options)
    scan_rdd = datasources.FileScanRDD(
        jvm_session,
        reader,
        file_partitions,
        output_schema,
        empty_seq,
        empty_metadata,
        source_options,
    )
    lines_df = DataFrame(
        jvm_session.internalCreateDataFrame(scan_rdd, output_schema, False), spark
    )
    return lines_df.withColumn("start", col("split").cast("long") * max_split_bytes)

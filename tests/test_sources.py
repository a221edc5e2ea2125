"""Tests for CSV parsing, Parquet directories and scratch storage."""

import gzip
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ordermill.plans import silver
from ordermill.schemas import CSV_RECORDS_SCHEMA, PAYMENTS, REVIEWS, SELLERS
from ordermill.session import session_defaults
from ordermill.sources import compaction, csv_records, lake
from ordermill.sources.csv_files import read_csv
from ordermill.sources.scratch import new_scratch_path
from tests.support import with_injected_failure, values

SELLER_HEADER = ",".join(SELLERS.columns)


def test_read_csv_preserves_special_characters_with_any_line_terminator(
    spark, tmp_path
):
    header = ",".join(REVIEWS.columns).upper()
    # Synthetic review with quotes, line breaks and a backslash to stress the parser.
    record = 'r1,, 4,"","a ""b"",\r\n c\nd\re\\",2018-02-30,2018-01-02'
    for file_index, terminator in enumerate(["\n", "\r\n", "\r"]):
        (tmp_path / f"{file_index}.csv").write_bytes(
            terminator.join([header, record, ""]).encode()
        )
    expected_row = (
        "r1",
        None,
        " 4",
        None,
        'a "b",\r\n c\nd\re\\',
        None,
        "2018-01-02 00:00:00",
    )
    assert values(read_csv(spark, str(tmp_path), REVIEWS)) == [expected_row] * 3


@pytest.mark.parametrize("multi_line", [True, False])
def test_zip_prefixes_preserve_leading_zeros(spark, tmp_path, multi_line):
    (tmp_path / "sellers.csv").write_bytes(
        f"{SELLER_HEADER}\r\ns1,01037,vila,QL\r\n".encode()
    )
    actual = read_csv(spark, str(tmp_path), SELLERS, multi_line)
    assert values(actual) == [("s1", "01037", "vila", "QL")]


def test_amount_with_decimal_comma_parses_as_null(spark, tmp_path):
    rows = ['o1,1,card,x,"12,90"', "o2,1,card,3,12.90"]
    (tmp_path / "payments.csv").write_text(
        "\n".join([",".join(PAYMENTS.columns), *rows])
    )
    assert values(read_csv(spark, str(tmp_path), PAYMENTS)) == [
        ("o1", 1, "card", None, None),
        ("o2", 1, "card", 3, "12.90"),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path, multi_line):
    reversed_header = ",".join(reversed(SELLERS.columns)).upper()
    (tmp_path / "a [1] 100%.csv").write_text(
        f'\ufeff{reversed_header}\nQL,"a ""b"",",1,s1\n'
    )
    extra_column_csv = f'"Fax No",{SELLER_HEADER}\n7,s2,,,'
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(extra_column_csv.encode()))
    (tmp_path / "c.csv").write_text(SELLER_HEADER)
    (tmp_path / "d.csv").touch()
    actual = read_csv(spark, str(tmp_path), SELLERS, multi_line)
    assert actual.columns == [*SELLERS.columns, "fax no"]
    assert values(actual) == [
        ("s1", "1", 'a "b",', "QL", None),
        ("s2", None, None, None, "7"),
    ]


def test_read_csv_rejects_file_with_missing_column(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        SELLER_HEADER.replace("seller_city", "town") + "\n"
    )
    with pytest.raises(ValueError, match="lacks the columns seller_city"):
        read_csv(spark, str(tmp_path), SELLERS)


def test_single_line_mode_splits_files_and_rejects_unclosed_quotes(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    lines = [SELLER_HEADER, *(f's{i},1,"a,b",QL' for i in range(3_000))]
    csv_path = tmp_path / "sellers.csv"
    silver_dir = str(tmp_path / "silver")
    options = silver.SilverOptions(single_line=[SELLERS.name])
    csv_path.write_bytes("\r\n".join(lines).encode())
    silver.build_silver(spark, str(tmp_path), silver_dir, [SELLERS], options)
    csv_path.write_bytes("\r\n".join([*lines, 's,1,"two', 'lines",QL']).encode())
    with pytest.raises(Exception, match="unclosed quote"):
        silver.build_silver(spark, str(tmp_path), silver_dir, [SELLERS], options)
    [sellers_df] = silver.read_silver(spark, silver_dir, SELLERS)
    assert (
        sellers_df.filter("seller_city = 'a,b'").count() == sellers_df.count() == 3_000
    )
    assert len(sellers_df.inputFiles()) > 4


def test_long_record_is_parsed_without_truncation(table_of):
    message = 'word "quoted",\n' * 20_000
    text = 'r1,o1,5,,"' + message.replace('"', '""') + '",,'
    records = table_of(
        CSV_RECORDS_SCHEMA,
        {"record_id": 1, "entity": REVIEWS.name, "record_no": 2, "csv_text": text},
        {"record_id": 2, "entity": REVIEWS.name, "record_no": 3, "csv_text": text[:-3]},
    )
    classified = csv_records.classify_records(records)
    accepted = csv_records.get_accepted_rows(classified, REVIEWS)
    assert values(accepted, "record_id", "review_comment_message") == [(1, message)]
    assert values(
        csv_records.get_rejected_records(classified), "record_no", "status", "csv_text"
    ) == [(3, "malformed", text[:-3])]


def test_write_folder_overwrites_all_partitions(spark, settings, table_of, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "table")
    df = table_of("day date, n int", {"day": "2018-01-01", "n": 1}, {"n": 2})
    lake.write_folder(df.withColumn("day", col("day") + 1), path, "day")
    lake.write_folder(df, path, "day")
    assert values(lake.read_folder(spark, path, df.schema)) == [
        ("2018-01-01", 1),
        (None, 2),
    ]

    lake.write_folder(df.limit(0), path, "day")
    empty_df = lake.read_folder(spark, path)
    assert (empty_df.dtypes, empty_df.count()) == (df.dtypes, 0)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_write_preserves_existing_rows(spark, table_of, tmp_path, partition_by):
    path = str(tmp_path / "table")
    df = table_of("n int, day date", {"n": 1, "day": "2018-01-01"})
    lake.write_folder(df, path, partition_by)
    with pytest.raises(Exception, match="injected failure"):
        lake.write_folder(with_injected_failure(df), path, partition_by)
    with pytest.raises(Exception, match="injected failure"):
        lake.append_idempotent(with_injected_failure(df), path, "monday", partition_by)
    assert values(lake.read_folder(spark, path)) == [(1, "2018-01-01")]
    for _ in range(2):
        lake.append_idempotent(df, path, "monday", partition_by)
    assert values(lake.read_folder(spark, path)) == [(1, "2018-01-01")] * 2
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_compacts_only_fragmented_partitions_without_data_loss(
    spark, tmp_path, monkeypatch
):
    path, target_bytes = str(tmp_path), 40_000
    day_expr = "CASE WHEN id = 0 THEN date'2018-01-01' WHEN id % 100 > 0 THEN date'2018-01-02' END"
    df = spark.range(3_000).selectExpr(
        "id", "md5(string(id)) AS text", f"{day_expr} AS day"
    )
    for load_id in range(6):
        lake.append_idempotent(
            df.filter(f"id % 6 = {load_id}"), path, str(load_id), "day"
        )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="injected failure"
    ):
        patch.setattr(
            compaction,
            "read_folder",
            lambda *args, **_: with_injected_failure(lake.read_folder(*args)),
        )
        compaction.compact_daily_partitions(spark, path, "day", target_bytes)

    assert compaction.compact_daily_partitions(spark, path, "day", target_bytes) == {
        "2018-01-02",
        None,
    }
    assert (
        compaction.compact_daily_partitions(spark, path, "day", target_bytes) == set()
    )
    small_stats, large_stats, null_stats = values(
        compaction.get_daily_file_stats(spark, path, "day")
    )
    assert small_stats[1] == null_stats[1] == 1 < large_stats[1] < 6
    assert values(lake.read_folder(spark, path)) == values(df)


def test_all_null_partition_column_keeps_date_type(spark, table_of, tmp_path):
    lake.write_folder(table_of("n int, day date", {"n": 2}), str(tmp_path), "day")
    assert lake.read_folder(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("day", "date"),
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS day"
    )
    lake.write_folder(df, str(tmp_path), "day")
    assert len(list(tmp_path.glob("day=0/*.parquet"))) > 1
    assert len(list(tmp_path.glob("*/*.parquet"))) < 8 * 50


def fake_cluster_session(**conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_use_configured_checkpoint_dir():
    session = fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (new_scratch_path(session, "step") for _ in range(2))
    assert first_path != second_path
    assert Path(first_path).parent == Path("hdfs:///shared/ordermill-app-1")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session(), "step")


def test_session_defaults_apply_only_to_unset_keys_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session_defaults(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_session_defaults_apply_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session_defaults(spark, {key: "5"}))
        with session_defaults(spark, {key: "5"}):
            outer_stack.close()
            assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None

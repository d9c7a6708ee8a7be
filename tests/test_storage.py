from __future__ import annotations

import bz2
import gzip
import zlib
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.errors import BadRequestError, NoInputError
from footfall.periods import Period
from footfall.plans.exports import export_log_lines
from footfall.runtime import scratch
from footfall.runtime.location import Location
from footfall.schema import APP_STATE
from footfall.sources.dashboard import DashboardTree
from footfall.sources.publishing import REPLACED_FOLDER, publish, restore_interrupted
from footfall.sources.raw_logs import FileNameTemplate, RawLogs, add_log_date
from footfall.sources.tables import ReportTable
from tests.builders import (
    day,
    event,
    make_df,
    log_line,
    explain_plan,
    list_published_files,
    make_raw_logs,
    rows_of,
    sighting,
    write_log,
)

MON = day("2025-01-06")
TUE = day("2025-01-07")
WED = day("2025-01-08")
DATED_FILE_TEMPLATE = "*.{yyyy}-{MM}-{dd}*"


def make_daily_events_df(spark, days, token):
    return make_df(spark, [event(d, token=token) for d in days])


def test_rerun_overwrites_target_partitions_even_without_rows(spark, warehouse):
    table = warehouse.clean_log
    publish(table.with_bulk(make_daily_events_df(spark, [MON, TUE, WED], "old")))
    publish(table.with_bulk(make_daily_events_df(spark, [TUE], "new"), [TUE, WED]))

    assert rows_of(table.read(), "log_date", "token") == [(MON, "old"), (TUE, "new")]
    assert rows_of(spark.read.parquet(table.root.uri)) == rows_of(table.read())
    backups = Path(table.root.uri, REPLACED_FOLDER).glob("*/*")
    assert sorted(folder.name for folder in backups) == [
        f"log_date={TUE}",
        f"log_date={WED}",
    ]


def test_nothing_is_published_if_any_write_fails(spark, warehouse):
    publish(warehouse.clean_log.with_bulk(make_daily_events_df(spark, [MON], "old")))
    before = list_published_files(warehouse.root)
    failing_df = make_df(spark, [sighting(MON)], APP_STATE.columns).repartition(2)
    failing_df = failing_df.withColumn(
        "token", F.raise_error("disk on fire").cast("string")
    )

    with pytest.raises(Exception, match="disk on fire"):
        publish(
            warehouse.clean_log.with_bulk(
                make_daily_events_df(spark, [MON, TUE], "new")
            ),
            warehouse.snapshots(APP_STATE).with_version(failing_df, MON),
        )

    assert list_published_files(warehouse.root) == before
    assert not list(Path(warehouse.root.uri).rglob("_staging*"))


def test_read_period_prunes_partitions_to_completed_days(spark, warehouse):
    table = warehouse.clean_log
    week = Period.parse("week", "2025-02")
    publish(
        table.with_bulk(
            make_daily_events_df(spark, [day("2025-01-05"), MON, WED], "u1")
        )
    )

    df = table.read_period(week, today=WED)
    assert rows_of(df, "log_date") == [(MON,)]
    assert {Path(file).parent.name for file in df.inputFiles()} == {f"log_date={MON}"}
    with pytest.raises(NoInputError, match="week 2025-02"):
        table.read_period(week, today=MON)


def test_exported_log_lines_match_byte_for_byte(spark, warehouse):
    row = event("2025-03-09 02:30:00", device=' "a"\t📱\\ ')
    export_log_lines(
        make_daily_events_df(spark, [MON, row["log_date"]], "old"), warehouse.root
    )
    export_log_lines(make_df(spark, [row, row]), warehouse.root)

    files = Path(warehouse.root.uri).glob("log_date=2025-03-09/part-*")
    assert (
        b"".join(file.read_bytes() for file in files)
        == f"{log_line(row)}\n".encode() * 2
    )
    assert Path(warehouse.root.uri, f"log_date={MON}").is_dir()


def test_dashboard_tree_overwrites_only_target_report_and_periods(spark, tmp_path):
    tree = DashboardTree(spark, tmp_path)
    week = Period.parse("week", "2025-01")
    month = Period.parse("month", "2025-01")
    hour = Period.parse("hour", "2025-01-04-11")

    def publish_report(name, views, periods, target_periods):
        rows = [
            {"grain": p.grain, "period": p.label, "appkey": 'a"', "page_views": views}
            for p in periods
        ]
        publish(
            tree.with_report(name, make_df(spark, rows, list(rows[0])), target_periods)
        )

    publish_report("new_users", 9, [week], [week])
    publish_report("page_views", 1, [week, month, hour], [week, month, hour])
    publish_report("page_views", 2, [week], [week, month])

    files = {
        str(f.parent): (tmp_path / f).read_text()
        for f in list_published_files(tmp_path)
    }
    assert files == {
        "hourly/2025/01/04/11/perform/pageview": 'a"\t1\n',
        "weekly/2025/01/perform/pageview": 'a"\t2\n',
        "weekly/2025/01/perform/newuser": 'a"\t9\n',
    }


def test_raw_logs_scan_only_files_in_target_period(spark, tmp_path):
    for log_date in ("2024-12-29", "2024-12-31", "2025-01-01", "2025-01-03"):
        write_log(tmp_path.joinpath(*log_date.split("-")[:2]), log_date, ["", log_date])
    raw_logs = make_raw_logs(spark, tmp_path / "{yyyy}" / "{MM}")

    lines = raw_logs.read_period(
        Period.parse("week", "2025-01"), today=day("2025-01-03")
    )
    assert sorted(file[-14:-4] for file in lines.inputFiles()) == [
        "2024-12-31",
        "2025-01-01",
    ]
    assert rows_of(lines, "line") == [("",), ("",), ("2024-12-31",), ("2025-01-01",)]
    with pytest.raises(NoInputError):
        raw_logs.read_period(Period.parse("month", "2025-02"))


def test_reads_file_names_with_special_characters_and_skips_non_matching_files(
    spark, tmp_path
):
    names = ("", "_x", "a b+%41", "[é]{1}*", "host:80", "\ufeffmarked")
    files = [write_log(tmp_path, MON, [name], name) for name in names]
    write_log(tmp_path, "2025-02-30", ["no such day"])
    (tmp_path / f"{files[2].name}.tmp").write_text("unfinished\n")

    raw_logs = make_raw_logs(spark, tmp_path)
    assert raw_logs.days() == [MON]
    assert rows_of(raw_logs.read()) == sorted(
        (f.name, MON, f.read_text()[:-1]) for f in files
    )


@pytest.mark.parametrize("bytes_per_task", [1, 5])
def test_each_line_is_read_once_across_input_splits(spark, tmp_path, bytes_per_task):
    content = "\ufeffa\r\n\né\rlast".encode()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    (tmp_path / f".hidden.{MON}").write_bytes(content)
    (tmp_path / f"plain.{MON}").write_bytes(content)
    (tmp_path / f".empty.{MON}").touch()
    lines = RawLogs(session, f"{tmp_path}/{DATED_FILE_TEMPLATE}").read()
    assert rows_of(lines, "line") == sorted(
        [("\ufeffa",), ("",), ("é",), ("last",)] * 2
    )


@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_same_content_yields_same_lines_regardless_of_file_name(spark, tmp_path, mark):
    codecs = {
        "txt": bytes,
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "deflate": zlib.compress,
    }
    expected = []
    for (suffix, compress), stem in product(
        codecs.items(), ["a", "_a", ".a", "a:%3A%", "-a"]
    ):
        name = f"{stem}.{MON}.{suffix}"
        (tmp_path / name).write_bytes(compress(f"{mark}one\n\ntwo\n".encode()))
        expected += [
            (name, line) for line in (mark * (suffix == "txt") + "one", "", "two")
        ]
    lines = RawLogs(spark, f"{tmp_path}/{DATED_FILE_TEMPLATE}").read()
    assert rows_of(lines, "source_file", "line") == sorted(expected)
    assert "Arrow" not in explain_plan(lines)


def test_only_plain_files_are_read_in_place_and_bom_detection_is_optional(
    spark, tmp_path
):
    plain_file = write_log(tmp_path, MON, ["a"])
    _ = write_log(tmp_path, TUE, ["\ufeffb"])
    raw_logs = make_raw_logs(spark, tmp_path)
    in_place_files = [
        file for file in raw_logs.read().inputFiles() if str(tmp_path) in file
    ]
    assert in_place_files == [plain_file.as_uri()]
    bom_stripped_df = RawLogs(spark, raw_logs.template, keep_marks=False).read()
    assert rows_of(bom_stripped_df, "line") == [("a",), ("b",)]


def test_distributed_file_listing_matches_batch_listing(spark, tmp_path):
    archive = tmp_path / "in [1]"
    for host, log_date in product(["web1", "web2", "db1"], [day("2024-12-31"), MON]):
        folder = archive / host / f"{log_date:%Y/%m}" / "logs"
        for name in ("", "_x", "a b+%41", "é:1"):
            write_log(folder, log_date, [], name)
        write_log(folder, "2025-02-30", [])
    raw_logs = make_raw_logs(
        spark, Location.of(spark, archive).literal + "/web?/{yyyy}/{MM}/logs"
    )
    for days, count in ((None, 16), ([MON], 8), ([day("2030-01-01")], 0)):
        listed_uris = [uri for (uri,) in rows_of(raw_logs.listing(days), "uri")]
        assert listed_uris == sorted(file.uri for file in raw_logs.files(days))
        assert len(listed_uris) == count


def test_recovery_does_not_restore_backup_of_completed_swap(spark, warehouse, tmp_path):
    table = warehouse.clean_log
    for token in ("old", "new"):
        publish(table.with_bulk(make_daily_events_df(spark, [MON], token)))
    Path(table.root.uri, f"log_date={MON}").rename(tmp_path / "archived")
    restore_interrupted(table.root)
    assert table.days() == []


def test_write_task_count_scales_with_period_data_size(spark, tmp_path):
    session = spark.newSession()
    period = Period.parse("day", "2025-01-06")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")

    def write_and_count_files(num_rows):
        folder = Location.of(session, tmp_path / str(num_rows))
        table = ReportTable(folder, ("grain", "period", "token"))
        columns = (
            "'day' AS grain",
            f"'{period.label}' AS period",
            "md5(string(id)) AS token",
        )
        publish(
            table.with_periods(
                session.range(0, num_rows, 1, 8).selectExpr(*columns), [period]
            )
        )
        return len(list_published_files(table.root))

    assert write_and_count_files(100) == 1 < write_and_count_files(100_000)


def test_file_name_templates_agree_in_python_and_in_spark(spark):
    template = FileNameTemplate("log+{dd}.{MM}.{yyyy}*")
    expected_dates = {
        "log+06.01.2025": MON,
        "log+07.01.2025.gz": TUE,
        "logg06.01.2025": None,
        "xlog+06.01.2025": None,
        "log+31.02.2025": None,
        "log+01.01.0000": None,
    }
    assert {name: template.day_of(name) for name in expected_dates} == expected_dates
    files = make_df(
        spark, [{"source_file": name} for name in expected_dates], ["source_file"]
    )
    assert rows_of(add_log_date(files, template)) == list(expected_dates.items())[:2]
    with pytest.raises(BadRequestError):
        FileNameTemplate("log.{yyyy}-{MM}.txt")


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    overrides = {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    get = spark.conf.get
    monkeypatch.setattr(
        spark.conf, "get", lambda key, *args: overrides.get(key) or get(key, *args)
    )
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BadRequestError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))

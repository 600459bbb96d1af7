"""Tests for CSV exports. All lines, including the deliberately malformed ones, are synthetic."""

import pytest

from tests.builders import DEFAULT_PAYMENT, history, make_payment, table
from tests.support import assert_same_rows, setting
from txn_risk.jobs.history import merge_exports, initialize_history
from txn_risk.operators.exports import parse_exports
from txn_risk.sources.csv_files import read_lines, restore_exports
from txn_risk.sources.history import read_history
from txn_risk.sources.tables import AppendTable, VersionedTable
from txn_risk.streaming.exports import load_exports
from txn_risk.streaming.runner import StreamOptions

COLUMNS = ["trans_num", *DEFAULT_PAYMENT, "is_fraud"]


def make_csv_line(trans_num, columns=COLUMNS, **overrides):
    values = make_payment(trans_num, **overrides)
    return ",".join(str(values.get(name, "extra")) for name in columns)


def make_csv_lines_df(spark, **files):
    records = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return table(spark, "csv_lines", reversed(records))


def test_quoting_and_field_counts(spark):
    cases = {
        make_csv_line("a", category='"x, ""y"""'): ('x, "y"', ""),
        make_csv_line("b", category=" padded "): (" padded ", ""),
        make_csv_line("c", category='6" nails'): ('6" nails', ""),
        make_csv_line("d", category="back\\slash"): ("back\\slash", ""),
        make_csv_line("e", category=f'"{'a""' * 20_000}"'): ('a"' * 20_000, ""),
        make_csv_line("f", category='""'): (None, "category"),
        make_csv_line(""): ("books", "trans_num"),
        make_csv_line("g", is_fraud='"0'): (None, "malformed"),
        make_csv_line("h", category='"open'): (None, "malformed"),
        make_csv_line("i") + ",": (None, "malformed"),
        make_csv_line("j", COLUMNS[:-1]): (None, "malformed"),
    }
    parsed = parse_exports(
        make_csv_lines_df(spark, one=[",".join(COLUMNS), "", "  ", *cases])
    ).collect()
    assert {row.line_text: (row.category, row.errors) for row in parsed} == cases


def test_files_and_archived_lines_handle_bom_and_carriage_returns_consistently(
    spark, tmp_path
):
    lines = [
        "\ufeff" + ",".join(COLUMNS),
        make_csv_line("a"),
        make_csv_line("b", category='"x\ry"'),
    ]
    lines_df = make_csv_lines_df(spark, one=lines)
    restore_exports(lines_df, f"{tmp_path}/restored")
    (tmp_path / "windows.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    for source_df in (
        lines_df,
        read_lines(spark, tmp_path / "restored"),
        read_lines(spark, tmp_path / "windows.csv"),
    ):
        parsed_df = parse_exports(source_df).select(
            "trans_num", "category", "is_fraud", "errors"
        )
        assert_same_rows(parsed_df, [("a", "books", 0, ""), ("b", "x\ry", 0, "")])


def test_numeric_fields_are_parsed_strictly(spark):
    amounts = {
        "1e2": 100.0,
        "+.5": 0.5,
        "7.": 7.0,
        '"3"': 3.0,
        " 3": None,
        "3d": None,
        "NaN": None,
        "0x1p3": None,
    }
    labels = {
        "+1": 1,
        "-1": -1,
        "007": 7,
        "1.0": None,
        "2147483648": None,
        "": None,
        "true": None,
    }
    lines = [
        make_csv_line(f"amt{text}".replace('"', "q"), amt=text) for text in amounts
    ]
    lines += [make_csv_line(f"label{text}", is_fraud=text) for text in labels]
    parsed = (
        parse_exports(make_csv_lines_df(spark, one=[",".join(COLUMNS), *lines]))
        .orderBy("line_no")
        .collect()
    )
    assert [row.amt for row in parsed[: len(amounts)]] == list(amounts.values())
    assert [row.is_fraud for row in parsed[len(amounts) :]] == list(labels.values())


def test_each_file_is_loaded_once_using_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    reordered_columns = ["", *reversed(COLUMNS[:-1]), "memo"]
    (input_dir / "first one+.csv").write_text(
        "\r\n".join(
            [
                ",".join(COLUMNS),
                make_csv_line("a"),
                make_csv_line("a"),
                ",".join(COLUMNS),
            ]
        )
    )
    options = StreamOptions(f"{output_dir}/checkpoint")
    load_exports(spark, str(input_dir), output_dir, options)
    (input_dir / "second.csv").write_text(
        "\n".join(
            [
                ",".join(reordered_columns),
                make_csv_line("b", reordered_columns, amt=7),
                "",
            ]
        )
    )
    load_exports(spark, str(input_dir), output_dir, options)
    load_exports(spark, str(input_dir), output_dir, options)

    loaded_df = (
        AppendTable(spark, f"{output_dir}/transactions")
        .read()
        .select("file_name", "trans_num", "amt", "is_fraud")
    )
    assert_same_rows(
        loaded_df,
        [("first one+.csv", "a", 40.0, 0)] * 2 + [("second.csv", "b", 7.0, None)],
    )
    quarantined = AppendTable(spark, f"{output_dir}/quarantine").read().collect()
    assert [(row.file_name, row.line_text) for row in quarantined] == [
        ("first one+.csv", ",".join(COLUMNS))
    ]


def test_file_split_across_partitions_preserves_header_and_line_order(spark, tmp_path):
    updates = [make_csv_line(f"t{i % 10}", amt=i) for i in range(300)]
    (tmp_path / "big.csv").write_text("\n".join([",".join(COLUMNS), *updates]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        assert read_lines(spark, tmp_path).rdd.getNumPartitions() > 8
        actual_df = read_history(spark, tmp_path / "big.csv").select("trans_num", "amt")
        assert_same_rows(actual_df, [(f"t{i}", 290.0 + i) for i in range(10)])


def test_large_export_is_restored_as_multiple_part_files(spark, tmp_path):
    names = ["007", "_a b/é%.csv"]
    lines = [",".join(COLUMNS), *[make_csv_line(f"t{i}") for i in range(25)]]
    restore_exports(
        make_csv_lines_df(spark, **dict.fromkeys(names, lines)),
        f"{tmp_path}/exports",
        lines_per_part=10,
    )
    assert len(list(tmp_path.rglob("part-*"))) == 6
    parsed_df = parse_exports(read_lines(spark, tmp_path / "exports")).select(
        "file_name", "trans_num", "errors"
    )
    assert_same_rows(
        parsed_df, [(name, f"t{i}", "") for name in names for i in range(25)]
    )


@pytest.fixture
def stored_history(spark, tmp_path):
    initialize_history(
        history(
            spark,
            [
                make_payment(name, is_fraud=1)
                for name in ("same", "restated", "spoiled")
            ],
        ),
        tmp_path,
    )
    return tmp_path


def test_merge_exports_is_idempotent_and_retains_previous_version(
    spark, stored_history
):
    header = ",".join(COLUMNS)
    older = [header, make_csv_line("restated", amt=1), make_csv_line("new", amt=2)]
    newer = [
        header,
        make_csv_line("restated", amt=3),
        make_csv_line("restated", amt=4, is_fraud=""),
        make_csv_line("spoiled", amt=-1),
    ]
    expected = [
        ("same", 40.0, 1, "kept", None),
        ("spoiled", 40.0, 1, "kept", None),
        ("restated", 4.0, 1, "updated", "b"),
        ("new", 2.0, 0, "inserted", "a"),
    ]
    for exports in ({"a": older, "b": newer}, {"a": older, "b": newer}, {"a": older}):
        merged_df = merge_exports(make_csv_lines_df(spark, **exports), stored_history)
        assert_same_rows(
            merged_df.select("trans_num", "amt", "is_fraud", "action", "source_file"),
            expected,
        )
    assert (
        VersionedTable(spark, stored_history / "history").read(version=1).count() == 3
    )
    assert (
        VersionedTable(spark, stored_history / "quarantine")
        .read(version=1)
        .first()
        .reason
        == "amt"
    )

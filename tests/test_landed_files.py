"""Tests for delimited and JSON file ingestion. All malformed input is synthetic."""

import json

import pytest

from rxmart.sources import (
    delimited,
    deliveries,
    feeds,
    landed,
    profiles,
    sales_deliveries,
)
from rxmart.sources.json_lists import split_json_arrays
from tests.support import assert_rows, collect_rows, get_physical_plan, settings


def write_landing_files(landing_dir, files: dict) -> str:
    for name, lines in files.items():
        (landing_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(landing_dir)


@pytest.fixture
def split_files(spark):
    """Force Spark to split even tiny files into multiple input partitions."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        yield


def test_explicit_types_preserve_values_lost_by_schema_inference(spark, tmp_path):
    path = write_landing_files(
        tmp_path,
        {"feed.txt": [" Pack  Id|ZIP code|note", "007|02134| a ", '8||"x|\\"y"']},
    )
    inferred_df = delimited.scan_delimited(spark, path)
    assert inferred_df.dtypes == [
        ("Pack__Id", "int"),
        ("ZIP_code", "int"),
        ("note", "string"),
    ]
    typed_df = delimited.scan_delimited(spark, path, types={"pack__id": "bigint"})
    assert_rows(typed_df, (7, "02134", " a "), (8, None, 'x|"y'))
    assert delimited.scan_delimited_text(spark, path).first()[" Pack  Id"] == "007"


@pytest.mark.parametrize(
    "second_file", [["a|b", "x|2"], ["a|b", "x"], ["a|b", "1|2|3"], ["b|a", "2|1"]]
)
def test_read_fails_on_record_or_header_schema_mismatch(spark, tmp_path, second_file):
    path = write_landing_files(
        tmp_path, {"1.txt": ["a|b", "1|2", "3|4", "5|6"], "2.txt": second_file}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|doesn't fit its columns"):
        delimited.scan_delimited(spark, path, types={"a": "int", "b": "int"}).collect()


@pytest.mark.parametrize("types", [None, {"a": "int"}])
def test_header_allows_trailing_delimiter(spark, tmp_path, types):
    path = write_landing_files(tmp_path, {"feed.txt": ["a|b|", "1|x|"]})
    assert_rows(delimited.scan_delimited(spark, path, types=types), (1, "x", None))


def test_manifest_lists_file_names_verbatim(database, tmp_path):
    path = write_landing_files(
        tmp_path,
        {"a b+c%20é.bin": ["é"], "_SUCCESS": ["x"], ".a.crc": ["x"], "z": [""]},
    )
    manifest = landed.store_file_manifest(path, database)
    assert_rows(manifest, (path, "a b+c%20é.bin", 3), (path, "z", 1))


def test_each_address_file_is_parsed_with_its_own_header(
    database, tmp_path, split_files, either_path
):
    header = "ZIP CODE| person code\t|remark|Address 2"
    lines = [
        *[""] * 70,
        "  ",
        header,
        "007| p1 |x|a\\b",
        header,
        header,
        "\t",
        "1|p2|||surplus",
    ]
    lines += [
        '|"p|3"|"a\\"|b"|"say \\"hi\\" \\\\ \\n"',
        '""|p4|6" pipe|  ',
        "1|p2|||surplus",
    ]
    files = {
        "address_1.txt": lines,
        "address_2.txt": ["city", "Île"],
        "address_3.txt": ["city"],
    }
    path = write_landing_files(
        tmp_path, {**files, "sales_1.txt": ["city", "elsewhere"]}
    )

    addresses = deliveries.load_address_deliveries(path, database)
    assert addresses.columns == ["file_name", *feeds.ADDRESSES.columns]
    assert_rows(
        addresses.select("zip_code", "person_code", "address_2", "city"),
        ("007", " p1 ", "a\\b", None),
        *[("ZIP CODE", " person code\t", "Address 2", None)] * 2,
        ("\t", None, None, None),
        *[("1", "p2", None, None)] * 2,
        (None, "p|3", 'say "hi" \\ \\n', None),
        (None, "p4", "  ", None),
        (None, None, None, "Île"),
    )


def test_quoted_header_is_parsed_into_column_names(database, tmp_path):
    path = write_landing_files(
        tmp_path, {"address_1.txt": ['"a|b"|"Person Code"|"city"', '"x"|"p1"|"Rome"']}
    )
    addresses = deliveries.load_address_deliveries(path, database)
    assert_rows(addresses.select("person_code", "city"), ("p1", "Rome"))


def test_validation_scans_records_once_after_reading_headers(spark, tmp_path):
    lines = landed.read_lines(
        spark,
        write_landing_files(tmp_path, {"sales_1.txt": ["psbr_id", "p1"]}),
        "*.txt",
    )
    plan = get_physical_plan(sales_deliveries.validate_sales_records(lines))
    assert plan.count(") Scan text") == 1 and "Window" not in plan


def test_types_are_inferred_from_all_values(spark, tmp_path, split_files):
    cases = [
        ("-2147483648", "int"),
        ("+0000000000000000000007", "int"),
        ('"5"', "int"),
        ("2147483648", "bigint"),
        ("-9223372036854775808", "bigint"),
        (" 7", "double"),
        ("1.5E-3", "double"),
        (".5", "double"),
        ("  ", "string"),
        ("7x", "string"),
        ("7\t", "string"),
        ("-", "string"),
    ]
    header = "|".join(f"c {n}" for n in range(len(cases) + 1))
    lines = [
        header,
        "|".join("1" * len(cases)),
        header,
        "|".join(value for value, _ in cases) + "||9",
    ]
    path = write_landing_files(tmp_path, {"any.txt": lines})
    inferred_types = deliveries.infer_column_types(
        landed.read_lines(spark, path, "*.txt")
    )
    expected = [dtype for _, dtype in cases] + ["string"]
    assert_rows(
        inferred_types,
        *[("any.txt", n + 1, f"c_{n}", dtype) for n, dtype in enumerate(expected)],
    )


def test_sales_records_are_accepted_or_quarantined(database, tmp_path):
    columns = ["extra", *reversed(feeds.SALES.columns)]

    def make_line(prescriber="p", pack="1", **fields):
        fields = {f"month_{name[1:]}": value for name, value in fields.items()}
        fields |= {"psbr_id": prescriber, "prod_id": pack}
        return "|".join(fields.get(column, "") for column in columns)

    valid_lines = [
        make_line(
            " p1 ",
            " +007 ",
            m1_trx_unit="2.9",
            m2_trx_unit="-1.9",
            m3_trx_dollar=" 1.5e1 ",
        ),
        make_line(
            "  ",
            m1_trx_vol="2147483647.9",
            m2_trx_vol="2147483647",
            m1_nrx_vol="-2147483648.5",
        ),
        make_line('"p|2"', m1_nrx_dollar="1e300"),
    ]
    rejected = {
        make_line() + "|": "field_count",
        "x": "field_count",
        "|".join(columns): "bad_key",
    }
    rejected[make_line("", m1_nrx_unit="x")] = "bad_key"
    for pack in ("", "1.0", "1\t", "9223372036854775808"):
        rejected[make_line(pack=pack)] = "bad_key"
    for invalid_value in (
        "  ",
        "n/a",
        "$1",
        "1d",
        "0x1p3",
        "1\t",
        "NaN",
        "1e999",
        "-1e999",
        "1 2",
        "1e",
    ):
        rejected[make_line(m5_rrx_dollar=invalid_value)] = "bad_number"
    for invalid_value in ("2147483648", "-2147483649", "3e9", "."):
        rejected[make_line(m12_rrx_vol=invalid_value)] = "bad_number"
    files = {
        "sales_1.txt": ["|".join(columns), *valid_lines, *rejected],
        "sales_2.txt": ["psbr_id", "p9"],
    }

    result = sales_deliveries.load_sales_deliveries(
        write_landing_files(tmp_path, files), database
    )
    assert_rows(
        result.where("status in ('ok', 'missing_column')"),
        ("sales_1.txt", "ok", "P1", 7, 1, None, 15.0),
        ("sales_1.txt", "ok", "", 1, None, 4294967294, None),
        ("sales_1.txt", "ok", "P|2", 1, None, None, None),
        ("sales_2.txt", "missing_column", "P9", None, None, None, None),
    )
    quarantine_df = database.read(sales_deliveries.QUARANTINE_TABLE).select(
        "line_text", "status"
    )
    assert_rows(quarantine_df, *rejected.items(), ("p9", "missing_column"))
    accepted_dtypes = dict(database.read(sales_deliveries.ACCEPTED_TABLE).dtypes)
    assert feeds.MONTH_COLUMN_TYPES.items() <= accepted_dtypes.items()


PROFILE = {
    "addresses": [{"zip_code": "007", "city": " Île", "floor": 3}, {"state": "ma"}],
    "name": {"first": "Зе", "last": None},
    "prescriber_id": "p1",
    "unknown": [{"closed": False}],
}
PROFILE_ROWS = [
    (False, "p1", "Зе", None, None, 1, " Île", None, "007"),
    (False, "p1", "Зе", None, None, 2, None, "ma", None),
]
NO_MEMBERS = (False, *[None] * 8)
MALFORMED = (True, *[None] * 8)
MALFORMED_JSON = [
    '{"prescriber_id": "p"',
    "{} x",
    "{}{}",
    "{},{}",
    "{}}",
    "{}]",
    "{}]]}",
    "{'a': 1}",
    "7",
]
MALFORMED_JSON += [
    '{"prescriber_id":"p"}]],"x":[[1',
    '{}],[{}]],"x":[[1',
    '{}], [{"specialty": "s"}]]}',
]


def test_json_lines(database, tmp_path, split_files):
    valid_lines = [json.dumps(PROFILE)] * 2 + [
        "",
        " \t",
        "{}",
        ' {"addresses": []} ',
        '{"name": null}',
    ]
    malformed_lines = [
        *MALFORMED_JSON,
        "null",
        "[{}]",
        "[]",
        '""',
        "export interrupted",
    ]
    path = write_landing_files(
        tmp_path, {"a.jsonl": valid_lines + malformed_lines, "b.json": ["{}"]}
    )
    result = profiles.load_profile_lines(path, database).drop("file_name")
    assert_rows(
        result,
        *PROFILE_ROWS * 2,
        *[NO_MEMBERS] * 3,
        *[MALFORMED] * len(malformed_lines),
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "in pieces"])
def test_json_documents(database, tmp_path, split_files, either_path, whole_file_bytes):
    array_lines = json.dumps(
        [PROFILE, {"note": '}]\\"{'}, PROFILE], indent=2
    ).splitlines()
    valid_files = {
        "one.json": ["", json.dumps(PROFILE).replace("{", "\n{")],
        "list.json": ["", *array_lines],
    }
    valid_files["marked.json"] = ["\ufeff[{}, {", "}]"]
    malformed_files = [
        array_lines[:-1],
        [*array_lines, "]"],
        [*array_lines, ",[]"],
        [""],
        ['{"a": "b', '"}'],
        ["[{},]"],
    ]
    malformed_files += [
        ["[", "{}", "{}]"],
        ["[{},", "{}]", "[", "{}]"],
        ["[,", "{}]"],
        ["[{},", "{},", "]"],
    ]
    malformed_files = {
        f"{n}.json": lines
        for n, lines in enumerate(malformed_files + [[text] for text in MALFORMED_JSON])
    }
    path = write_landing_files(
        tmp_path,
        {
            **valid_files,
            **malformed_files,
            "none.json": [" [", "]"],
            "other.jsonl": ["{}"],
        },
    )
    assert_rows(
        profiles.load_profile_documents(path, database, whole_file_bytes),
        *[("one.json", *row) for row in PROFILE_ROWS],
        *[("list.json", *row) for row in [*PROFILE_ROWS, NO_MEMBERS, *PROFILE_ROWS]],
        *[("marked.json", *NO_MEMBERS)] * 2,
        *[(name, *MALFORMED) for name in malformed_files],
    )


@pytest.mark.parametrize(
    "between", [",\n", ", ", "\n, "], ids=["own line", "same line", "comma first"]
)
def test_json_array_is_split_before_each_profile_regardless_of_formatting(
    spark, tmp_path, between
):
    profile = json.dumps({**PROFILE, "note": '"}, {'}, indent=1)
    path = write_landing_files(
        tmp_path, {"a.json": [f"[{between.join([profile] * 100)}]"]}
    )
    assert split_json_arrays(landed.read_lines(spark, path, "*.json")).count() == 101


@pytest.mark.parametrize("indent", [None, 2])
def test_scan_json_handles_arbitrary_schema(spark, tmp_path, indent):
    path = write_landing_files(
        tmp_path, {"a.json": [json.dumps({"a": {"b": [1, 2]}}, indent=indent)]}
    )
    assert collect_rows(profiles.scan_json(spark, path, bool(indent)), "a.b") == [
        ([1, 2],)
    ]

"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.types import StructType

from playtally.quality.csv_profiles import profile_records
from playtally.schemas import PLAY_RECORDS_SCHEMA, STRING, TIMESTAMP_NTZ, SchemaError
from playtally.sources import queries
from playtally.sources.csv_export import export_csv, read_export
from playtally.sources.csv_files import RECORDS_PER_SLICE, read_folder, split_files
from playtally.sources.csv_inference import read_inferred
from playtally.sources.csv_records import (
    get_invalid_records,
    drop_header_rows,
    parse_records,
    read_records,
    with_extra_columns,
)
from playtally.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    table,
    write_files,
)

FIELDS = st.text(' a,"\\\r\n#é\N{GUITAR}\N{LINE SEPARATOR}', max_size=6)
FILES = st.tuples(
    st.lists(st.lists(FIELDS, min_size=1, max_size=4), min_size=1, max_size=12),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
    st.sampled_from(["", "\n", "\N{BYTE ORDER MARK}"]),
)
few_examples = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def make_raw_records(spark, bodies):
    return split_files(table(spark, "object_key string, body string", bodies.items()))


def written(files):
    """Serialize `files` with Python's csv module; return the bodies and expected raw records."""
    bodies, expected = {}, []
    for index, (records, quoting, line_ending, prefix) in enumerate(files):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        bodies[f"{index}.csv"] = prefix + buffer.getvalue()
        expected += [
            (f"{index}.csv", n, records[0], fields) for n, fields in enumerate(records)
        ]
    return bodies, expected


@few_examples
@given(st.lists(FILES, min_size=20, max_size=20))
def test_csv_writer_output_round_trips(spark, files):
    bodies, expected = written(files)
    assert_rows(make_raw_records(spark, bodies), expected)


def test_reading_single_file_ignores_sibling_files(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": "n\n1", "b.csv": "n\n2"})
    assert_rows(
        drop_header_rows(read_folder(spark, f"{source_dir}/a.csv")),
        [("a.csv", 1, ["n"], ["1"])],
    )


@pytest.mark.parametrize(
    "body", ["a\n1".encode("utf-16"), gzip.compress(b"a\n1\n", mtime=0)[:-5]]
)
def test_unreadable_file_raises_instead_of_reading_as_empty(spark, tmp_path, body):
    with pytest.raises(PythonException, match="cannot read odd.csv"):
        read_folder(spark, write_files(tmp_path, {"odd.csv": body})).count()


@pytest.mark.parametrize("size", [10 * RECORDS_PER_SLICE, 10 * RECORDS_PER_SLICE + 1])
def test_large_file_is_parsed_across_partitions(spark, size):
    bodies, expected = written(
        [([[str(n)] for n in range(size)], csv.QUOTE_MINIMAL, "\n", "")]
    )
    result_df = split_files(
        table(spark, "object_key string, body string", bodies.items()), tasks=4
    )
    assert_rows(result_df, expected)
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_long_fields_do_not_overflow_stack(spark):
    field = 'x""\n' * 200_000
    (record,) = drop_header_rows(
        make_raw_records(spark, {"a": f'a,b\n"{field}",{"y" * 10**6}\n'})
    ).collect()
    assert record.fields == [field.replace('""', '"'), "y" * 10**6]


def test_casts_values_without_timezone_conversion(spark):
    body = "listen_time,user_id\n2025-03-09T02:30:00.25+09:00,-007.0\nNone,NaN\n"
    assert_rows(
        read_records(
            make_raw_records(spark, {"a": body}), PLAY_RECORDS_SCHEMA, strict=True
        ),
        [(-7, None, at("2025-03-09 02:30:00.25")), (None, None, None)],
    )


def test_column_metadata_overrides_header_null_values_and_timestamp_format(spark):
    schema = (
        StructType()
        .add("country", STRING, metadata={"header": "Land", "missing": ["", "-"]})
        .add("time", TIMESTAMP_NTZ, metadata={"pattern": "dd/MM/yyyy HH:mm"})
    )
    body = "Land,time\nNA,09/03/2025 02:30\n-,2025-03-10 10:00:00\n,\nXY,31/02/2025 10:00\n"
    assert_rows(
        read_records(make_raw_records(spark, {"a": body}), schema),
        [("NA", at("2025-03-09 02:30")), (None, at("2025-03-10 10:00")), (None, None)],
    )


def test_strict_mode_error_identifies_file_and_record(spark):
    raw_df = make_raw_records(spark, {"web/late.csv": "user_id\n1\n\nguest\n"})
    with pytest.raises(
        SparkRuntimeException, match=r"bad record 2 in web/late\.csv.*guest"
    ):
        read_records(raw_df, PLAY_RECORDS_SCHEMA, strict=True).count()


def test_invalid_records_retain_all_fields(spark):
    parsed_df = parse_records(
        make_raw_records(spark, {"a": "user_id,x\nu1,NA\n1,2,3\n"}), PLAY_RECORDS_SCHEMA
    )
    header = ["user_id", "x"]
    assert_rows(
        get_invalid_records(parsed_df),
        [
            ("a", 1, "bad_integer", "user_id", "u1", header, ["u1", "NA"]),
            ("a", 2, "surplus_fields", None, None, header, ["1", "2", "3"]),
        ],
    )


def test_infers_schema_across_files(spark):
    bodies = {
        "a": "n,x.y,t,N,none\n1,2,2025-01-01 10:00:00,7\n",
        "b": "x.y,N,n\n2.5,seven,NA\n",
    }
    result_df = read_inferred(make_raw_records(spark, bodies))
    assert result_df.dtypes == [
        ("N", "string"),
        ("n_", "bigint"),
        ("none", "string"),
        ("t", "timestamp_ntz"),
        ("x.y", "double"),
    ]
    assert_rows(
        result_df,
        [("7", 1, None, at("2025-01-01 10:00"), 2.0), ("seven", *[None] * 3, 2.5)],
    )


def test_schemaless_scan_keeps_all_records_that_fit_header(spark, typical):
    reference_sql = load_statement("exported_titles_and_tempos")
    result_df = queries.csv_scan(spark, typical)
    assert_matches_sql(result_df.select("track_name", "tempo"), reference_sql, typical)


def test_infers_booleans_and_scientific_notation(spark):
    result_df = read_inferred(
        make_raw_records(spark, {"a": "b,e,t\nTrue,1e-05,true\nFALSE,+.5,1\n,3,\n"})
    )
    assert result_df.dtypes == [("b", "boolean"), ("e", "double"), ("t", "string")]
    assert_rows(
        result_df, [(True, 1e-05, "true"), (False, 0.5, "1"), (None, 3.0, None)]
    )


def test_profile_compares_records_by_column_name_and_raw_value(spark):
    bodies = {
        "a": "n,ok\n7,true\n7.0,NA\n1e3,,surplus\n",
        "b": "ok,n,x\ntrue,7\n",
        "c": "n\n7.0",
    }
    assert_rows(
        profile_records(make_raw_records(spark, bodies)),
        [
            ("n", "float", 5, 2, 0, 3),
            ("ok", "boolean", 5, 2, 3, 1),
            ("x", "empty", 5, 2, 5, 0),
        ],
    )


def test_column_limit_is_enforced_only_when_set(spark):
    raw_df = make_raw_records(spark, {"a": ",".join(map(str, range(1500)))})
    assert len(with_extra_columns(raw_df, PLAY_RECORDS_SCHEMA)) == 1503
    with pytest.raises(SchemaError, match="header"):
        with_extra_columns(raw_df, PLAY_RECORDS_SCHEMA, limit=1000)


@few_examples
@given(
    st.lists(
        st.tuples(*[st.none() | FIELDS.filter(bool)] * 2), min_size=60, max_size=60
    )
)
def test_export_round_trips(spark, tmp_path_factory, text_pairs):
    path = str(tmp_path_factory.getbasetemp() / "export")
    timestamps = [None, at("2025-03-09 02:30:00.000001"), at("0987-01-01 00:00")]
    rows = [
        (first, timestamps[n % 3], last) for n, (first, last) in enumerate(text_pairs)
    ]
    source_df = table(spark, "first string, time timestamp_ntz, last string", rows)
    export_csv(source_df, path)
    assert_rows(read_export(spark, path, source_df.schema), rows)
    assert_rows(read_records(read_folder(spark, path), source_df.schema), rows)

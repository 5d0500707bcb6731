"""Tests for catalog update files, using Python's CSV reader as the reference. All file contents are synthetic."""

import csv
import io
from collections import defaultdict
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from loafcast.functions.text import MISSING_MARKERS
from loafcast.plans.catalog import read_catalog_files, upsert_catalog
from loafcast.sources.catalog_updates import REQUIRED_COLUMNS, catalog_records
from loafcast.sources.inputs import SCHEMAS
from tests import samples
from tests.support import assert_same_rows, create_df, sorted_rows, read_output_table

LANDED_AT = datetime(2022, 1, 4)

csv.field_size_limit(1_000_000)


def present(value):
    return None if value in MISSING_MARKERS else value


def parse_csv_records(text):
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    if not set(REQUIRED_COLUMNS) <= set(header):
        return []
    return [
        tuple(present(dict(zip(header, record)).get(name)) for name in REQUIRED_COLUMNS)
        for record in records
    ]


def assert_parsed_like_csv(spark, file_contents):
    files = [(str(i), LANDED_AT, text) for i, text in enumerate(file_contents)]
    expected = [
        (name, LANDED_AT, *record)
        for name, _, text in files
        for record in parse_csv_records(text)
    ]
    assert_same_rows(
        catalog_records(create_df(spark, files, SCHEMAS["catalog_files"])), expected
    )


@st.composite
def file_texts(draw):
    field_strategy = st.text('a0 ,"\r\n\\ž', max_size=4) | st.sampled_from(
        MISSING_MARKERS
    )
    header = draw(st.permutations([*REQUIRED_COLUMNS, "notes"]))
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer, quoting=draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    )
    writer.writerows(
        [header, *draw(st.lists(st.lists(field_strategy, max_size=6), max_size=5))]
    )
    return buffer.getvalue()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(file_texts(), min_size=10, max_size=10))
def test_parser_matches_csv_reader_on_well_formed_files(spark, file_contents):
    assert_parsed_like_csv(spark, file_contents)


def test_parser_handles_bom_blank_lines_unescaped_quotes_and_long_fields(spark):
    header = ",".join(REQUIRED_COLUMNS)
    long_name = 'a "" b,\n' * 30_000
    assert_parsed_like_csv(
        spark,
        [
            "",
            "\n",
            header,
            f'\ufeff\r\n\n{header}\r\n\r\n,,\n007,5" roll\n \n""\nA',
            f'{header}\nA,"{long_name}",x',
        ],
    )


def test_reports_files_missing_required_columns(spark, dirty_dir, tmp_path):
    files = sorted_rows(samples.read_table(dirty_dir, "catalog_files"))
    expected = [
        (name, *record) for name, _, text in files for record in parse_csv_records(text)
    ]
    assert_same_rows(read_catalog_files(spark, dirty_dir, tmp_path), expected)

    unusable_files = [(name,) for name, _, text in files if not parse_csv_records(text)]
    assert unusable_files
    assert_same_rows(
        read_output_table(spark, tmp_path, "unusable_files").select("file_name"),
        unusable_files,
    )


def non_conflicting_products(records):
    versions_by_code = defaultdict(set)
    for code, *attributes in records:
        versions_by_code[code].add(tuple(attributes))
    return {
        code: tuple(map(present, *versions))
        for code, versions in versions_by_code.items()
        if present(code) and len(versions) == 1
    }


def test_upsert_applies_updates_by_arrival_time_regardless_of_ingestion_order(
    spark, dirty_dir, tmp_path
):
    base_catalog = samples.read_table(dirty_dir, "product_catalog")
    files = sorted(
        sorted_rows(samples.read_table(dirty_dir, "catalog_files")),
        key=lambda file: (file[1], file[0]),
    )
    expected = {}
    for name, records in [
        (None, sorted_rows(base_catalog)),
        *[(name, parse_csv_records(text)) for name, _, text in files],
    ]:
        expected.update(
            {
                code: (code, *values, name)
                for code, values in non_conflicting_products(records).items()
            }
        )

    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    upsert_catalog(
        spark,
        samples.write_tables(
            data_dir, product_catalog=base_catalog, catalog_files=files[-1:]
        ),
        output_dir,
    )
    samples.write_tables(data_dir, catalog_files=files[:-1])
    for _ in range(2):
        assert_same_rows(
            upsert_catalog(spark, str(data_dir), output_dir), expected.values()
        )
    assert {
        row.reason
        for row in read_output_table(spark, output_dir, "ignored_records").collect()
    } == {"missing_code", "conflicting"}

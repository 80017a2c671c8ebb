"""Test the load job on small, hand-written landing folders."""

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from wardlake.ingest.batch import group_by_width
from wardlake.ingest.load import LoadOptions, load_folder
from wardlake.ingest.profile import profile_files
from wardlake.ingest.rows import MissingColumnError, apply_declared_schema
from wardlake.ingest.validation import validate_deliveries
from wardlake.operators.cleaning import Rules
from wardlake.sources.csv_records import read_records
from wardlake.sources.filesystem import FileSystem
from wardlake.sources.landing import list_deliveries
from wardlake.sources.loaded import VACCINATION_TABLE, read_loaded_table
from wardlake.sources.store import Store

BEDS_CSV = "id,beds,kind\na,10,x\na,10,x\nb,20,y\nc,,y\nd,30,\ne,1000,z\ne,2000,z\nf,22,w\ng,28,v\nh,24,u\ni,26,t\n"


class LoadHarness:
    def __init__(self, spark, root):
        self.spark = spark
        self.landing = root / "landing"
        self.store = Store(spark, str(root / "store"))
        self.landing.mkdir()

    def land(self, **files):
        for stem, text in files.items():
            (self.landing / f"{stem}.csv").write_text(text)
        return list_deliveries(self.spark, str(self.landing))

    def load(self, table="t", **options):
        registry = {file.name: table for file in self.landing.iterdir()}
        options = LoadOptions(key_columns=["id"], **options)
        return load_folder(
            self.spark,
            str(self.landing),
            self.store.root,
            registry=registry,
            options=options,
        )

    def stored(self):
        return self.store.table("t").read()


@pytest.fixture
def folders(spark, tmp_path):
    return LoadHarness(spark, tmp_path)


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(max_values_in_task=0)], ids=["small", "as_if_large"]
)
def test_load_imputes_nulls_caps_outliers_and_deduplicates(folders, rules):
    folders.land(beds=BEDS_CSV)
    report = folders.load(rules=rules)
    expected_beds = {
        "a": 12,
        "b": 20,
        "c": 25,
        "d": 30,
        "e": 40,
        "f": 22,
        "g": 28,
        "h": 24,
        "i": 26,
    }
    assert_same_rows(
        folders.stored(),
        zip(
            expected_beds, map(float, expected_beds.values()), "xyyxzwvut", strict=True
        ),
    )
    assert list(report.lines()) == [
        "read beds.csv: 11 rows, 0 bad records set aside",
        "table t: 9 rows written, 9 stored",
    ]


@pytest.mark.parametrize(
    ("landing", "store"), [("", "somewhere"), ("somewhere", ""), (None, None)]
)
def test_unset_landing_or_store_path_fails_fast(landing, store):
    with pytest.raises(ValueError, match="is not set"):
        load_folder(None, landing, store)


def test_incremental_load_skips_unchanged_files_and_appends_corrections(folders):
    folders.land(first="id,v\n01,a\n,b\n")
    folders.load()
    assert folders.load().files == []
    folders.land(first="id,v\n01,a\n,b\n01,c\n", again="V,ID\nb,\n")
    assert folders.load().rows_added == {"t": 1}
    assert_same_rows(folders.stored(), [("01", "a"), (None, "b"), ("01", "c")])


@pytest.mark.parametrize(
    "options", [{}, {"commit_each_file": True}, {"files_per_batch": 1}], ids=str
)
def test_schema_drift_is_resolved_by_column_name_regardless_of_batching(
    folders, options
):
    folders.land(a="id,n,ok,old\n1,7,TRUE,x\n", b="ok,n,id,new\ntrue,<11,2,-0\n")
    folders.load(**options)
    assert folders.stored().schema == StructType.fromDDL(
        "id string, n string, ok boolean, old string, new double"
    )
    assert_same_rows(
        folders.stored(), [("1", "7.0", True, "x", None), ("2", "<11", True, None, 0.0)]
    )


def test_long_narrow_file_and_wide_file_are_cleaned_separately_then_merged(folders):
    columns = [f"c{i}" for i in range(49)]
    folders.land(
        wide=f"id,{','.join(columns)}\nw,{','.join(columns)}\n",
        long="id\n" + "".join(f"{i}\n" for i in range(30_000)),
        short="c0,id\nx,s\n,t\n",
    )
    groups = [
        [file.delivery.file_name for file in group]
        for group in group_by_width(folders.load().files)
    ]
    assert groups == [["wide.csv", "short.csv"], ["long.csv"]]
    assert_same_rows(
        folders.stored().groupBy("c0").count(), [("c0", 1), ("x", 2), (None, 30_000)]
    )


def test_bad_records_are_quarantined_once(folders):
    # The corrupt records are synthetic test data.
    deliveries = folders.land(a='id,v\n1,a,extra\n2,"open\n3,c\n', empty="")
    report_df = validate_deliveries(deliveries, folders.store.quarantine(), ["id"])
    assert_same_rows(report_df.select("n_bad", "n_rows"), [(2, 1), (0, 0)])
    folders.load()
    expected = [
        ("a.csv", "too_many_fields", "1,a,extra"),
        ("a.csv", "unclosed_quote", '2,"open'),
    ]
    assert_same_rows(folders.store.quarantine().read().drop("file_id"), expected)
    assert_same_rows(folders.stored(), [("3", "c")])


@pytest.mark.parametrize("fatal_version", [1, 2, 3])
def test_load_recovers_from_crash_at_any_commit(folders, monkeypatch, fatal_version):
    folders.land(a="id\n1\n", b="id\n1\n2\n", c="id\n2\n3\n")
    original_rename = FileSystem.rename

    def crash_before_commit(self, source, target):
        if target.endswith(f"{fatal_version}.json"):
            raise SystemExit
        original_rename(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(FileSystem, "rename", crash_before_commit)
        folders.load(commit_each_file=True)
    assert folders.store.table("t").read("id string").count() == fatal_version - 1
    assert len(folders.load(commit_each_file=True).files) == 4 - fatal_version
    assert_same_rows(folders.stored(), ["1", "2", "3"])


def test_load_fails_on_corrupt_table_without_modifying_it(folders, tmp_path):
    folders.land(a="id\n1\n")
    folders.load()
    # Simulate a corrupt Parquet file.
    (file,) = (tmp_path / "store").rglob("*.parquet")
    file.write_text("garbled")
    folders.land(b="id\n2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        folders.load()
    assert (folders.store.table("t").version().number, file.read_text()) == (
        1,
        "garbled",
    )


def test_type_inference_considers_every_value(spark, folders):
    expected_types = {
        ("015009", "14E247"): "string",
        (" +1", "-2 "): "bigint",
        ("1", "NA"): "double",
        ("1", "9223372036854775808"): "double",
        ("1.", "1e3"): "double",
        ("", "null"): "double",
        ("TRUE", "false"): "boolean",
        ("Y", "N"): "string",
        ("1", "12D"): "string",
        ("1", '"2\n"'): "string",
        ("1", "true"): "string",
        ("2024-10-01", "2024-10-02"): "string",
    }
    header = ["id", *(f"c{i}" for i in range(1, len(expected_types)))]
    deliveries = folders.land(
        a="".join(
            ",".join(row) + "\n" for row in [header, *zip(*expected_types, strict=True)]
        )
    )
    (profile,) = profile_files(read_records(spark, deliveries), deliveries, ["id"])
    assert [column.data_type for column in profile.columns] == list(
        expected_types.values()
    )


def test_declared_schema_requires_all_columns_and_counts_parse_failures(spark, folders):
    deliveries = folders.land(a="Rate,Bed Count,Other\n---,1.5,x\n.5,3\nNA,\n")
    records_df = read_records(spark, deliveries)
    parsed_df = apply_declared_schema(
        records_df, deliveries, StructType.fromDDL("bed_count int, rate double")
    )
    assert_same_rows(
        parsed_df.drop("file_id"), [(None, None, 2), (3, 0.5, 0), (None, None, 0)]
    )
    with pytest.raises(MissingColumnError, match="a.csv has no column state"):
        apply_declared_schema(
            records_df, deliveries, StructType.fromDDL("state string")
        )


def test_read_loaded_table_returns_null_for_missing_columns_and_invalid_values(folders):
    folders.land(a="State,Staff Pct\nQA,1.5\nQB,---\n")
    folders.load(VACCINATION_TABLE)
    expected = [
        (None, "QA", None, 1.5, None, None),
        (None, "QB", None, None, None, None),
    ]
    assert_same_rows(read_loaded_table(folders.store, VACCINATION_TABLE), expected)

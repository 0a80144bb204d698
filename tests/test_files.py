from itertools import product

from canvass.sources.files import write_csv
from canvass.sources.folders import read_folder
from canvass.sources.stores import create_small_dataframe
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import write_files
from tests.support.plans import get_query_plan

EDGE_CASE_STRINGS = [
    "",
    "null",
    *' ,"\\\n\r\t\0#é\N{BYTE ORDER MARK}\N{LINE SEPARATOR}',
]


def test_csv_roundtrip_preserves_edge_case_strings(spark, tmp_path):
    texts = ["".join(parts) for parts in product(EDGE_CASE_STRINGS, repeat=3)] + [
        "x" * 2_000_000
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = create_small_dataframe(spark, rows, "first string, number bigint, last string")
    assert_same_rows(write_csv(df, str(tmp_path / "export")), rows)


def test_reads_all_files_regardless_of_name_or_size(spark, tmp_path):
    names = [
        "d/_x.xml",
        "d/.y.xml",
        "_late/z.xml",
        "12:30 é 100%+[1]*.xml",
        "a=1/b.ZIP",
    ]
    files = {name: name.encode() for name in names} | {
        "a=1/c/empty.zip": b"",
        "d.gz": b"\xff",
    }
    folder = write_files(tmp_path / "in 100%", files) + "/"
    files_df = read_folder(spark, folder)
    assert_same_rows(files_df.drop("modified_at"), files.items())
    assert "LocalTableScan" not in get_query_plan(files_df)
    zips_df = read_folder(spark, folder, "*.[zZ][iI][pP]").filter(
        "modified_at IS NOT NULL"
    )
    assert to_sorted_tuples(zips_df.select("path")) == [
        ("a=1/b.ZIP",),
        ("a=1/c/empty.zip",),
    ]


def test_lists_directory_tree_too_large_for_one_task(spark, tmp_path):
    files = {f"{index % 400}/{index}/report.xml": b"x" for index in range(800)}
    files_df = read_folder(spark, write_files(tmp_path, files))
    assert_same_rows(files_df.drop("modified_at"), files.items())

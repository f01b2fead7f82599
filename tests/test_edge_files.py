import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from graphloom.sources import edge_files

LINES = "file_name string, line_no bigint, line string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES)


def arcs(df):
    return sorted((r.src, r.dst, r.weight) for r in df.collect())


@pytest.mark.parametrize(
    "lines, expected",
    [
        (["1\t2"], [(1, 2, 1), (2, 1, 1)]),
        (["1\t2", "2\t1", "1\t2"], [(1, 2, 1), (2, 1, 1)]),
        (["1\t2\t99"], [(1, 2, 1), (2, 1, 1)]),
        (["7\t7"], [(7, 7, 1)]),
        (["-1\t3000000000"], [(-1, 3000000000, 1), (3000000000, -1, 1)]),
        (["0012\t+5", "12\t5\t"], [(5, 12, 1), (12, 5, 1)]),
        ([], []),
    ],
)
def test_good_files_load(spark, lines, expected):
    df = lines_df(spark, [("f", i + 1, line) for i, line in enumerate(lines)])
    assert arcs(edge_files.load_edge_file(df, "f")) == expected


@pytest.mark.parametrize(
    "bad",
    ["1", "1\t", "1 2", "src\tdst", "1.0\t2", "1\t 2", "", "1\t2\r", "１\t2", "99999999999999999999\t1", "# header"],
)
def test_bad_line_fails_and_is_quoted(spark, bad):
    df = lines_df(spark, [("f", 1, "3\t4"), ("f", 2, bad)])
    with pytest.raises((CapturedException, PySparkException, Exception)) as err:
        edge_files.load_edge_file(df, "f").collect()
    assert "bad edge line" in str(err.value)
    assert bad.strip() in str(err.value)


def test_quarantine_reasons(spark):
    rows = [
        ("f", 1, ""),
        ("f", 2, "   "),
        ("f", 3, "12"),
        ("f", 4, "1,2"),
        ("f", 5, "1\t"),
        ("f", 6, "1\t2\r"),
        ("f", 7, "n/a\t3"),
        ("f", 8, "99999999999999999999\t1"),
        ("f", 9, "1\t2"),
        ("f", 10, "+1\t-2\tnote"),
    ]
    got = {r.line_no: r.reason for r in edge_files.quarantine_edge_lines(lines_df(spark, rows)).collect()}
    assert got == {
        1: "blank",
        2: "blank",
        3: "too_few_fields",
        4: "too_few_fields",
        5: "not_integer",
        6: "not_integer",
        7: "not_integer",
        8: "out_of_range",
    }


def test_validate_and_load_clean_skip_whole_files(spark):
    rows = [
        ("good", 1, "1\t2"),
        ("good", 2, "2\t3"),
        ("bad", 1, "4\t5"),
        ("bad", 2, "x\t5"),
        ("bad", 3, "oops"),
    ]
    df = lines_df(spark, rows)
    report = {r.file_name: r for r in edge_files.validate_edge_files(df).collect()}
    assert report["good"].loadable and report["good"].n_bad == 0 and report["good"].first_bad_line is None
    assert not report["bad"].loadable
    assert (report["bad"].n_lines, report["bad"].n_bad) == (3, 2)
    assert (report["bad"].first_bad_line_no, report["bad"].first_bad_line) == (2, "x\t5")
    assert arcs(edge_files.load_clean_edge_files(df)) == [(1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1)]


def test_text_files_round_trip(spark, tmp_path):
    from graphloom.operators.graph import symmetrize
    from graphloom.sinks.text import write_edge_list

    edges = spark.createDataFrame([(1, 2), (2, 1), (-3, 4), (5, 5), (1, 2)], "src bigint, dst bigint")
    out = str(tmp_path / "edges")
    write_edge_list(edges, out)
    assert arcs(edge_files.read_edge_list(spark, out)) == arcs(symmetrize(edges))


def test_folder_of_text_files(spark, tmp_path):
    from graphloom.plans.friendship import load_edge_folder

    files = {
        "plain.tsv": b"1\t2\n2\t1\n0012\t5\textra\n7\t7\n",
        "deep/er/windows ends+100%.tsv": b"1\t2\r\n2\t3\r\n",
        "old ends.tsv": b"3\t4\r4\t5",
        "bad.tsv": b"8\t9\n\nsrc\tdst\n",
        "empty.tsv": b"",
        "\u00e9\u4e2d.tsv": b"-1\t99999999999999999999\n",
    }
    for name, data in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    report = load_edge_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == sorted(
        [
            ("plain.tsv", 4, 0, True, 5),
            ("deep/er/windows ends+100%.tsv", 2, 0, True, 4),
            ("old ends.tsv", 2, 0, True, 4),
            ("bad.tsv", 3, 2, False, 0),
            ("\u00e9\u4e2d.tsv", 1, 1, False, 0),
        ]
    )
    pairs = {(1, 2), (12, 5), (7, 7), (2, 3), (3, 4), (4, 5)}
    want = sorted({(a, b, 1) for a, b in pairs} | {(b, a, 1) for a, b in pairs})
    assert arcs(spark.read.parquet(str(tmp_path / "out" / "arcs"))) == want

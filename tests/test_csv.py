"""CSV files with odd lines and quoted values. All rows are made up."""

from collections import Counter

from shelfrank.sources.feed import read_export_csv, read_id_map_csv


def test_export_lines_follow_their_positions(spark, tmp_path):
    header = "user_id,book_id,is_read,rating,is_reviewed"
    lines = ['"5",1,2,3,4', "\u0663,1,2,3,4", "   ", "", "1,2", "1,2,3,4,5,6", " 1,+2,-3,4.0,9999999999", header, "7,8,0,0,0"]
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.csv").write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    (tmp_path / "deep" / "b.csv").write_text("any,first,line\n1,1,1,1,1")
    (tmp_path / "empty.csv").write_text("")
    expected = [
        (None, 1, 2, 3, 4), (None, 1, 2, 3, 4), (None,) * 5, (1, 2, None, None, None), (1, 2, 3, 4, 5),
        (None, 2, -3, None, None), (None,) * 5, (7, 8, 0, 0, 0), (1, 1, 1, 1, 1),
    ]
    assert Counter(map(tuple, read_export_csv(spark, str(tmp_path)).collect())) == Counter(expected)


def test_large_export_files_are_read_in_parts(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("h\n" + "".join(f"{i},1,1,5,0\n" for i in range(30000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_export_csv(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 8
        assert rows.count() == 60000 and rows.where("user_id is null").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_id_map_columns_are_found_by_name(spark, tmp_path):
    odd = 'a "quoted", long\r\nname '
    (tmp_path / "1.csv").write_text("id,ref,title\n1,007,\n2, x ,\"\"\n", newline="")
    (tmp_path / "2.csv").write_text('title,id,ref\n"' + odd.replace('"', '""') + '",3,\nid,4,ref\n', newline="")
    (tmp_path / "3.csv").write_text("ref,id,other\nR,5,zzz\n", newline="")
    found = read_id_map_csv(spark, str(tmp_path), ["id", "ref", "title"])
    assert Counter(map(tuple, found.collect())) == Counter(
        [("1", "007", None), ("2", " x ", ""), ("3", None, odd), ("4", "ref", "id"), ("5", "R", None)]
    )

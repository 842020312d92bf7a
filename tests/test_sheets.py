"""Score sheets read from text files; the sheets are made up for the test."""

from sluice.plans.sheets import load_score_sheets

SHEETS = {
    "a/one.txt": "\ufeff班级  姓名  年龄  性别  科目 成绩\r\n7  Ada 20\t女 math 90\r\n\r\n7 Ada 20 女 math 90\r\n",
    "two.txt": "班级 姓名 年龄 性别 科目 成绩\n8 李雷 ? 男 math 70\n8 Lee Ray 21 男 math 70\n 8 Bo 21 男 english 100 ",
    "empty.txt": "",
}


def test_load_score_sheets(spark, tmp_path):
    for name, text in SHEETS.items():
        path = tmp_path / "sheets" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    out = str(tmp_path / "out")
    loaded = load_score_sheets(spark, str(tmp_path / "sheets"), out)
    assert sorted(map(tuple, loaded.collect())) == [
        ("a/one.txt", 2, 7, "Ada", 20, "女", "math", 90),
        ("a/one.txt", 4, 7, "Ada", 20, "女", "math", 90),
        ("two.txt", 4, 8, "Bo", 21, "男", "english", 100),
    ]
    rejects = spark.read.parquet(out + "/rejects").select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("two.txt", 2, "not_integer"), ("two.txt", 3, "token_count")]


def test_header_names_are_a_parameter(spark, tmp_path):
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "s.txt").write_text("class name age gender subject score\n1 Al 9 男 math 3\n")
    names = "class name age gender subject score".split()
    assert load_score_sheets(spark, str(tmp_path / "sheets"), str(tmp_path / "out"), names).count() == 1
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).count() == 0

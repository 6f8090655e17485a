"""Column expressions on small hand-made rows."""


from martspark.functions.expressions import (date_from_parts, days_between, integer_ratio,
                                             prefix_before, split_field, truncated_quotient)
from martspark.functions.tariff import tariff_profile
from martspark.functions.text import (rtrim_ascii_space, tokens, tokens_keep_empty, trim_controls,
                                      word_label)


def test_tokens_split_on_ascii_white_space_only(spark):
    df = spark.createDataFrame([("  a\tb\x0bc\x0cd\re\nf  g h ",), ("",), ("   ",)], "line string")
    got = [r[0] for r in df.select(tokens("line")).collect()]
    assert got == [["a", "b", "c", "d", "e", "f", "g h"], [], []]


def test_keep_empty_split_yields_one_leading_empty_token(spark):
    df = spark.createDataFrame([("  a b  \t",), ("x",)], "line string")
    got = [r[0] for r in df.select(tokens_keep_empty(rtrim_ascii_space("line"))).collect()]
    assert got == [["", "a", "b"], ["x"]]


def test_word_label_lowercases_and_strips_four_marks(spark):
    df = spark.createDataFrame([("Data.",), ("SPARK,!?",), ("e.g;",), ("İstanbul",)], "w string")
    got = [r[0] for r in df.select(word_label("w")).collect()]
    assert got == ["data", "spark", "eg;", "i̇stanbul"]


def test_trim_controls_removes_tabs_and_cr_but_keeps_other_spaces(spark):
    df = spark.createDataFrame([("\t x y \r\n",), (" z ",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_controls("s")).collect()]
    assert got == ["x y", " z ", None]


def test_truncated_quotient_truncates_toward_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (3, 0), (None, 2)], "a bigint, b bigint")
    got = [r[0] for r in df.select(truncated_quotient("a", "b")).collect()]
    assert got == [3, -3, None, None]
    got = [r[0] for r in df.select(integer_ratio("a", "b", 100)).collect()]
    assert got == [350, -350, None, None]


def test_tariff_profile_matches_exactly(spark):
    rows = [("Résidentiel", "Base"), ("Résidentiel", "HP/HC"), ("Résidentiel", "HPH/HPE/HCH/HCE"),
            ("Professionnel", "Base"), ("Professionnel", "HP/HC"), ("Professionnel", "HPH/HPE/HCH/HCE"),
            ("Entreprise", "Base"), ("Entreprise", "HP/HC"), ("Entreprise", "HPH/HPE/HCH/HCE"),
            ("Residentiel", "Base"), ("Entreprise ", "Base"), ("Résidentiel", "Base"),
            ("Résidentiel", "hp/hc"), (None, "Base"), ("Résidentiel", None)]
    df = spark.createDataFrame(rows, "k string, d string")
    got = [r[0] for r in df.select(tariff_profile("k", "d")).collect()]
    assert got == ["RES1", "RES2", "ERR", "PRO1", "PRO2", "ERR", "ENT1", "ENT2", "ENT4",
                   "ERR", "ERR", "ERR", "ERR", "ERR", "ERR"]


def test_dates_and_fields(spark):
    df = spark.createDataFrame([(2025, 1, 9, 2025, 1, 1, "1-URGENT"), (2024, 2, 29, 2024, 2, 29, "LOW")],
                               "y1 int, m1 int, d1 int, y2 int, m2 int, d2 int, p string")
    out = df.select(days_between(date_from_parts("y1", "m1", "d1"), date_from_parts("y2", "m2", "d2")),
                    prefix_before("p", "-"), split_field("p", "-", 1)).collect()
    assert [tuple(r) for r in out] == [(8, "1", "URGENT"), (0, "LOW", None)]

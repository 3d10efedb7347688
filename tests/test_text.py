"""Upper-casing rules on made-up strings."""

from __future__ import annotations

from tumblecash.functions.text import upper_text

# Made-up strings covering one-to-many mappings, language-neutral rules and blanks.
CASES = [
    ("istanbul", "ISTANBUL"),
    ("émile", "ÉMILE"),
    ("straße", "STRASSE"),
    ("ﬁn", "FIN"),
    ("ŉ", "ʼN"),
    ("ı and i", "I AND I"),
    ("İ", "İ"),
    ("ὀδυσσεύς", "ὈΔΥΣΣΕΎΣ"),
    ("µ", "Μ"),
    ("ǅ", "Ǆ"),
    ("  tab\tline\n", "  TAB\tLINE\n"),
    ("é", "É"),
    ("北京 42 🙂", "北京 42 🙂"),
    ("", ""),
    (None, None),
]


def test_upper_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, v string")
    got = [r.u for r in df.select("i", upper_text("v").alias("u")).orderBy("i").collect()]
    assert got == [want for _, want in CASES]
    assert all(g is None or g.upper() == g for g in got)

"""Splitting, strict number checks, feed and tag parsing, and tuple text."""

from pyspark.sql import functions as F

from fixtures import feed_frame, tag_frame
from tagrollup.functions import text
from tagrollup.sources import feed, tags


def _fields(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    parts = text.split_fields(F.col("line"))
    rows = df.select(F.size(parts).alias("n"), F.transform(parts, lambda x: text.trim(x)).alias("f")).collect()
    return [(r["n"], list(r["f"])) for r in rows]


def test_split_drops_trailing_empty_fields_then_trims(spark):
    got = _fields(spark, ["a,b,,", "a,b, ", "", ",,,", "  ", " a\t, b ,c", "a,,b", ", ,"])
    assert got == [
        (2, ["a", "b"]),
        (3, ["a", "b", ""]),
        (0, []),
        (0, []),
        (1, [""]),
        (3, ["a", "b", "c"]),
        (3, ["a", "", "b"]),
        (2, ["", ""]),
    ]


def test_feed_reasons_in_order(spark):
    # Made-up malformed feed lines, one per rule.
    lines = [
        "",
        "s1,GDT,1459548000000,10.0,4.0",
        "source,channel,date,sum,max,min,count",
        "s1,GDT,2016-04-02T00:00:00Z,10.0,4.0,1.0,4",
        "s1,GDT,1459548000000,N/A,4.0,1.0,4",
        "s1,GDT,1459548000000,10.0,,,0",
        "s1,GDT,1459548000000,10.0,4.0,1.0,12.0",
        "s1,GDT,1459548000000,10.0,4.0,1.0,3000000000",
        "s1,GDT,1459548000000,10,5,4.0,1.0,4",
        "s1,GDT,99999999999999999999,10.0,4.0,1.0,4",
    ]
    got = {r["line_no"]: r["reason"] for r in feed.quarantine_feed_lines(feed_frame(spark, lines)).collect()}
    assert got == {1: "too_few_fields", 2: "too_few_fields", 3: "bad_epoch", 4: "bad_epoch", 5: "bad_number",
                   6: "bad_number", 7: "bad_count", 8: "bad_count", 9: "bad_count", 10: "bad_epoch"}
    assert feed.read_measurements(feed_frame(spark, lines)).count() == 0


def test_feed_values_bind_by_name_and_keep_case(spark):
    # Made-up feed lines: padding, exponent, NaN, infinity, a signed count,
    # a firmware field and trailing commas.
    lines = ["s2, GDT ,1459548000000,20.0,9.0,2.0,5",
             "s1,gdt,1459548000000,1e3,NaN,-Infinity,+7,fw2.1",
             "\ts4 ,WTR,1459548000000,1.5,2.5,0.5,96,,"]
    rows = {(r["source"], r["channel"]): r for r in feed.read_measurements(feed_frame(spark, lines)).collect()}
    assert set(rows) == {("s2", "GDT"), ("s1", "gdt"), ("s4", "WTR")}
    assert rows[("s2", "GDT")]["max_value"] == 9.0 and rows[("s2", "GDT")]["min_value"] == 2.0
    assert rows[("s2", "GDT")]["sample_count"] == 5
    odd = rows[("s1", "gdt")]
    assert odd["sum_value"] == 1000.0 and odd["min_value"] == float("-inf") and odd["sample_count"] == 7
    assert odd["max_value"] != odd["max_value"]
    assert rows[("s4", "WTR")]["sample_count"] == 96
    assert rows[("s4", "WTR")]["date"].timestamp() == 1459548000


def test_every_feed_line_parsed_or_quarantined(spark, data_root):
    from tagrollup.sources import tables

    lines = tables.feed_lines(spark, f"{data_root}/odd")
    parsed, bad = feed.split_feed(lines)
    assert parsed.count() + bad.count() == lines.count()
    assert parsed.join(bad, "line_id").count() == 0


def test_tag_lines_quarantine_and_quotes(spark):
    # Made-up tag lines.
    lines = ["s1,GDT,zipCode,", "s1,GDT,zipCode, ", 's1,GDT,city,"Ede, GLD"', "", "\ts1 , GDT ,city,  Ede West ",
             "source,channel,tag_key,tag_value"]
    df = tag_frame(spark, lines)
    bad = {r["line_id"]: r["fields"] for r in tags.quarantine_tag_lines(df).collect()}
    assert bad == {1: 3, 4: 0}
    staged = {r["line_id"]: r for r in tags.stage_tags(df).collect()}
    assert staged[2]["tag_value"] == ""
    assert staged[3]["tag_value"] == '"Ede'
    assert staged[5]["staged_line"] == "(s1,GDT,city,Ede West)"
    assert staged[6]["tag_key"] == "tag_key"


def test_staged_text_reads_back_without_parentheses(spark):
    df = tag_frame(spark, ["s2,GDT,city,Ede (GLD)", "s1,GDT,zipCode,3452,ignored"])
    staged = tags.stage_tags(df).select(F.col("staged_line").alias("value"))
    back = sorted(tuple(r) for r in tags.tags_from_staged_text(staged).collect())
    assert back == [("s1", "GDT", "zipCode", "3452"), ("s2", "GDT", "city", "Ede GLD")]


def test_tuple_rows_print_numbers_as_java(spark):
    df = spark.createDataFrame([("k", "v", 1e7, float("nan"), None, 4294967294)],
                               "k string, v string, s double, mn double, mx double, c long")
    line = df.select(text.format_tuple_row(*[F.col(c) for c in df.columns])).first()[0]
    assert line == "(k,v,1.0E7,NaN,null,4294967294)"


def test_number_grammar(spark):
    from tagrollup.functions import numbers

    cases = {
        "1": True, "-2.5": True, "+3.": True, ".5": True, "1e5": True, "1.5E-3": True, "NaN": True,
        "-Infinity": True, "+NaN": True, "1d": False, "1f": False, "0x1p3": False, "inf": False,
        "nan": False, "1e": False, ".": False, "": False, "1,5": False, "1 5": False, "--1": False, "e5": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", numbers.is_decimal_text(F.col("t")).alias("ok")).collect()}
    assert got == cases
    ints = {"96": True, "+7": True, "-0": True, "96.0": False, "2147483648": False, "3000000000": False, "": False}
    df = spark.createDataFrame([(k,) for k in ints], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", numbers.is_int_text(F.col("t")).alias("ok")).collect()}
    assert got == ints


def _split_in_python(line):
    """Split at commas, drop trailing empty fields, trim U+0000..U+0020: the rule, restated."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return [p.strip("".join(chr(c) for c in range(0x21))) for p in parts]


def test_split_matches_the_rule_on_random_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([",", " ", "\t", "\x00", "\x1f", "a", "1", "é", "(", '"'])

    @settings(max_examples=20, deadline=None)
    @given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
        parts = text.split_fields(F.col("line"))
        got = {r["i"]: list(r["f"]) for r in df.select(
            "i", F.transform(parts, lambda x: text.trim(x)).alias("f")).collect()}
        for i, line in enumerate(lines):
            assert got[i] == _split_in_python(line), repr(line)

    check()


def test_every_64_bit_epoch_is_parsed_or_quarantined(spark):
    epochs = ["1762000000000", "1762000000000000000", "-9223372036854775808", "9223372036854775807", "253402300799999"]
    lines = spark.createDataFrame([(i, "c/f.csv", None, i, f"s,GDT,{epoch},1,1,1,1") for i, epoch in enumerate(epochs)],
                                  "line_id bigint, file_name string, received_at timestamp, line_no int, line string")
    parsed, bad = feed.split_feed(lines)
    assert sorted(r.line_id for r in parsed.where("date is not null").select("line_id").collect()) == [0, 4]
    assert {(r.line_id, r.reason) for r in bad.collect()} == {(i, "bad_epoch") for i in (1, 2, 3)}


def test_both_halves_of_a_feed_come_from_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Made-up lines; every third one is malformed.
    rows = [(i, "a/f", i, f"s{i},c,1577836800000,1.5,2,1,{'x' if i % 3 == 0 else 4}") for i in range(30)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    lines = lines.mapInPandas(counted, lines.schema).selectExpr("*", "timestamp '2020-01-02' as received_at")
    parsed, bad = feed.split_feed(lines)
    assert sorted(r.source for r in parsed.collect()) == sorted(f"s{i}" for i in range(30) if i % 3)
    assert {r.line_id: r.line for r in bad.collect()} == {row[0]: row[3] for row in rows if row[0] % 3 == 0}
    assert read.value == len(rows)

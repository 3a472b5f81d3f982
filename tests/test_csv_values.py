from pyspark.sql import functions as F

from tallyhall.sources import files

# Made up for the test: values with and without quotes, line breaks, spaces and commas.
RECORDS = ["a,b,c", "a,,c", ",", " a , b ", '"a,1",b', '"say ""hi""",b,', '"two\nlines",b', "a\tb,c", "a", "ä,日本,\U0001f600", 'x,""', "a,'b',\\"]


def test_values_are_those_of_a_csv_parser(spark):
    rows = spark.createDataFrame([(r, r) for r in RECORDS], "line string, record string")
    schema = ", ".join(f"c{i} string" for i in range(4))
    parsed = F.from_csv("line", schema, {"escape": '"', "multiLine": "true"})
    wanted = {r["line"]: [r[f"c{i}"] for i in range(4)] for r in rows.select("line", parsed.alias("p")).select("line", "p.*").collect()}
    found = {r["line"]: (r["record"] + [None] * 4)[:4] for r in files._with_tokens(rows, "record").collect()}
    assert found == wanted

from tidewater.plans.validation import record_problems

# Made-up landed lines: a header of three fields, then good, blank, short, long and
# multi-line records, and a quote left open at the end of the second file.
LINES = [
    ("f1", 1, "a,b,c"),
    ("f1", 2, "1,2,3"),
    ("f1", 3, ""),
    ("f1", 4, "1,2"),
    ("f1", 5, "1,2,3,4"),
    ("f1", 6, '1,"two'),
    ("f1", 7, 'lines, here",3'),
    ("f1", 8, '1,"x,""y""",3'),
    ("f2", 1, '"a","b"'),
    ("f2", 2, "1,2"),
    ("f2", 3, '1,"open'),
    ("f2", 4, "still,open"),
]


def test_problems_match_hand_derived(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    expected = {
        ("f1", 3, "blank", 0),
        ("f1", 4, "short", 2),
        ("f1", 5, "long", 4),
        ("f2", 3, "unclosed_quote", 2),
    }
    for block in (2, 3, 65536):
        got = {tuple(r) for r in record_problems(df, block_lines=block).collect()}
        assert got == expected

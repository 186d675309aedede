"""Templates must cover every line, match what they stand for, and be few."""

import re

from floodscope.plans import messages, templates
from tests.conftest import duck, rows_of_duck, rows_of_spark, sf_dir


def _matches(template, line):
    if template is None or line is None:
        return template is line
    return re.fullmatch(".*".join(map(re.escape, template.split(templates.ANYTHING))), line, re.DOTALL) is not None


def test_templates_of_stored_rejects(spark):
    for folder in ("odd", "sf0.1"):
        got = rows_of_spark(templates.rejected_line_templates(spark, sf_dir(folder)))
        lines = [r[0] for r in rows_of_duck(duck(sf_dir(folder)), f"SELECT value FROM ({messages.REJECT_MALFORMED_LINES_SQL})")]
        assert sum(n for _, n, _ in got) == len(lines) and 5 < len(got) <= 2 + 1 / templates.SHARE
        for template, n, example in got:
            assert _matches(template, example) and n <= sum(_matches(template, line) for line in lines)
            assert template in (None, templates.ANYTHING) or n >= templates.SHARE * sum(line is not None for line in lines)


def test_formats_of_several_programs(spark):
    """Made-up lines of two programs, rare lines, an empty one and null."""
    lines = [(f"worker {k} started job j{k}", 2) for k in range(30)] + [(f"level=warn msg={k}  took {k} ms", 1) for k in range(40)]
    lines += [("odd one out", 1), ("", 1), (None, 7)]
    table = spark.createDataFrame(lines, "value string, n bigint")
    got = {t: n for t, n, _ in rows_of_spark(templates.line_templates(table, 0.1))}
    assert got == {"worker <*> started job <*>": 60, "level=warn <*>  took <*> ms": 40, "<*>": 2, None: 7}
    assert templates.line_templates(table.where("false")).isEmpty()
    assert rows_of_spark(templates.line_templates(table.where("value is null"))) == [(None, 7, None)]

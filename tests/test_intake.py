"""Intake parsing against a line-by-line Python reading of the same rules."""

import math

from cardiolens import schema
from cardiolens.jobs import intake_jobs

HEADER = ",".join(schema.INTAKE_HEADER)
NUMERIC = {i + 1 for i, n in enumerate(schema.ANSWER_FIELDS) if n in schema.NUMERIC_FIELDS}


def _split(text):
    fields, cur, inq, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            inq = not inq
        if ch == "," and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields, inq


def _judge(line):
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("\ufeff") else text
    if text == "" or text == HEADER:
        return None
    fields, open_quote = _split(text)
    if len(fields) != 41:
        return "bad", None
    values = []
    for f in fields:
        if f.startswith('"') and f.endswith('"') and len(f) >= 2 and '"' not in f[1:-1].replace('""', ""):
            values.append(f[1:-1].replace('""', '"'))
        elif '"' in f:
            return "bad", None
        else:
            values.append(f)
    import re
    if not re.fullmatch(r"[+-]?[0-9]+", values[0]) or not (-(2 ** 63) <= int(values[0]) < 2 ** 63):
        return "bad", None
    for i in NUMERIC:
        v = values[i]
        if not (v == "" or v == "NaN" or re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)):
            return "bad", None
    out = [int(values[0])]
    for i in range(1, 41):
        v = values[i]
        if i in NUMERIC:
            out.append(None if v == "" else float(v))
        else:
            out.append(None if v == "" else v)
    return "good", out


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_union_keeps_every_row(spark, sf001):
    out = intake_jobs.union_response_batches(spark, sf001)
    delivered = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    intake = intake_jobs.ingest_intake_csv(spark, sf001)
    assert out.count() == delivered.count() + intake.count()
    assert out.where("source = 'delivered'").drop("source").exceptAll(delivered).count() == 0

"""The strict JSON test against Python's parser, on texts damaged for the test."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tablewatch.functions import is_json_object
from tablewatch.plans import jobs

WHOLE = ['{"a":1,"b":["x",null,2.5e3],"c":{"d":"e\\n"}}', '{"k": "v", "n": NaN}']
ODD = [
    None, "", " ", "{}", " \n{}\t", "{} x", "{}]", '{"a":1},{"b":2}', '{},"x"] {', "{'a':1}", "[1]", '"{}"', "null",
    '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', '{"a":"\\ud800"}', '{"a":"x\ty"}', '{"a":/**/1}', "﻿{}", "{}\x00", '{"a":01}',
    '{"a":"' + "x" * 100_000 + '"}',
]


def _one_object(text, allow_nan):
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    def constant(name):
        if not allow_nan:
            raise ValueError

    try:
        return text is not None and isinstance(json.loads(text, object_pairs_hook=unique, parse_constant=constant), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("allow_nan", [False, True])
def test_same_decision_as_pythons_parser(spark, allow_nan):
    pick = random.Random(7)
    texts = list(ODD)
    for _ in range(2000):
        text = pick.choice(WHOLE)
        place = pick.randrange(len(text))
        texts.append(text[:place] + pick.choice(["", *'{}[]",:\\0 1eE.-ntN/\n\t']) + text[place + pick.randrange(2):])
    table = spark.createDataFrame(enumerate(texts), "id int, text string")
    got = dict(table.select("id", is_json_object(F.col("text"), allow_nan)).collect())
    assert [t for i, t in enumerate(texts) if got[i] is not _one_object(t, allow_nan)] == []
    assert 100 < sum(got.values()) < 1500


def test_replies_and_log_lines_are_parsed_without_python(spark, odd):
    for job in (jobs.diagnosis_from_replies, jobs.load_incidents_json):
        assert "Python" not in job(spark, odd)._jdf.queryExecution().executedPlan().toString()

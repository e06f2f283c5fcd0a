"""Cleaning rules against a plain-Python statement of them, over many generated odd strings."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from revlens.functions import calendar_date, list_size
from revlens.plans.cleaning import elite_years


def python_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if len(t) < 10 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t[:10]):
        return None
    if len(t) > 10 and t[10] != " ":
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def python_size(text, none_token=None):
    if text is None or (none_token is not None and text == none_token):
        return 0
    return len(re.split(r",\s*", text))


def python_elite(text):
    t = None if text is None else text.strip(" ")
    if not t:
        return []
    return [int(p) if re.fullmatch(r"[0-9]+", p) and int(p) < 2**31 else None for p in re.split(r",\s*", t)]


def _strings(seed, n=400):
    # Made-up values, including malformed ones on purpose.
    rng = random.Random(seed)
    pieces = ["2019", "20", "-", "02", "30", "29", "12", "31", "01", " ", "  ", ",", ", ", ",  ", "x", "None", "",
              "07/08/2019", "9999", "0000", "13", "\t", "é", "99999999999", "2021-06-15", "2020-02-29 10:00:00"]
    out = [None, "", " ", "None", "2019-02-30", "2019-02-28", " 2019-02-28 ", "2019-02-28x", "2019-02-28 x",
           "2019-2-28", "2019-02-28\t1", "20,20", "a,", ",", ", ,", "2019, 2020,2021"]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))))
    return out


def test_rules_match_python(spark):
    texts = _strings(7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = df.select(
        "i",
        calendar_date("t").alias("d"),
        list_size("t").alias("n"),
        list_size("t", none_token="None").alias("f"),
        elite_years("t").alias("e"),
    ).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row.d == python_date(text), text
        assert row.n == python_size(text), text
        assert row.f == python_size(text, "None"), text
        assert row.e == python_elite(text), text

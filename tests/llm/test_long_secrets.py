"""The entropy scan of long strings against plain Python. The random strings are made up and open nothing."""
from __future__ import annotations

import math
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import secret_scan


def plain(text: str, limit: float, window: int = secret_scan.WINDOW):
    hot = [i for i in range(len(text) - window + 1)
           if math.log2(window) - sum(n * math.log2(n) for n in Counter(text[i:i + window]).values()) / window >= limit]
    return (hot[0], hot[-1] + window) if hot else (None, None)


def test_long_random_strings_end(spark):
    pick = random.Random(2)
    texts = ["".join(pick.choices(string.ascii_letters + string.digits, k=n)) for n in (20, 21, 400, 100_000)] + ["ab12" * 3000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", secret_scan.hot_stretch(F.col("text"), F.lit(3.9)).alias("hot"))
    assert {r.text: tuple(r.hot) for r in rows.collect()} == {t: plain(t, 3.9) for t in texts}
